"""barflow: market-data analytics on Spark.

Builds OHLCV bars from price ticks and broker history, finds two-bar reversal
signals per strategy configuration and session, prices an entry trigger with a
four-step ladder of targets and stops, and follows every signal through the
tick stream into a ledger of entries and exits. Everything is a function from
DataFrames to DataFrames; strategy parameters are columns, so one plan serves
any number of instruments, configurations and days.
"""

__all__ = ["session"]
