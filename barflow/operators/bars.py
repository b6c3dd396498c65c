"""OHLCV bars from ticks and roll-ups of broker history.

Tick bars are built in two steps. Ticks are first rolled into one-minute bars
(:func:`minute_bars`), which is the only step that touches every tick: it
shuffles once on (symbol, minute), removes redelivered copies and aggregates in
the same stage, and spreads even the busiest instrument over its minutes. Every
longer timeframe whose length divides the hour is then an aggregate of minute
bars, which nest exactly inside N-minute buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.time import add_minutes, bar_color, hour_grid_floor
from barflow.sources.candles import BAR_COLUMNS, DAILY_TIMEFRAME
from barflow.sources.ticks import valid_ticks

TICK_BAR_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "tick_count"]
HOUR_DIVISORS = (1, 2, 3, 4, 5, 6, 10, 12, 15, 20, 30, 60)


def _first_last(value: str):
    order = F.struct("ts", "seq")
    return F.min_by(value, order), F.max_by(value, order)


def minute_bars(messages: DataFrame) -> DataFrame:
    """One-minute bars per symbol from raw feed messages.

    Columns: symbol, minute_ts, open, high, low, close, volume, tick_count.
    Valid ticks only; one tick per seq; open/close by (ts, seq).
    """
    ticks = valid_ticks(messages).select(
        "symbol", "seq", "ts", "ltp", "qty", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute_ts")
    )
    # One shuffle: de-duplication and the minute aggregate share this partitioning.
    deduped = ticks.repartition("symbol", "minute_ts").dropDuplicates(["symbol", "minute_ts", "seq"])
    first, last = _first_last("ltp")
    return deduped.groupBy("symbol", "minute_ts").agg(
        first.alias("open"),
        F.max("ltp").alias("high"),
        F.min("ltp").alias("low"),
        last.alias("close"),
        F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def _rolled_prices() -> list:
    return [
        F.min_by("open", "minute_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "minute_ts").alias("close"),
    ]


def _roll_minutes(minutes: DataFrame, keys: list, bucket) -> DataFrame:
    return minutes.withColumn("bar_ts", bucket).groupBy(*keys, "bar_ts").agg(
        *_rolled_prices(),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("tick_count").cast("long").alias("tick_count"),
    )


def intraday_bars(messages: DataFrame, timeframe: int, offset: int = 0) -> DataFrame:
    """N-minute bars labelled by their start, on an hour-restarting grid shifted
    by ``offset`` minutes. ``timeframe`` must divide 60."""
    if timeframe not in HOUR_DIVISORS:
        raise ValueError(f"timeframe must divide 60, got {timeframe}")
    minutes = minute_bars(messages)
    return _roll_minutes(minutes, ["symbol"], hour_grid_floor("minute_ts", timeframe, offset)).select(
        *TICK_BAR_COLUMNS
    )


def series_bars(messages: DataFrame, series: DataFrame) -> DataFrame:
    """Bars for many (symbol, timeframe) series at once, each timeframe dividing 60.

    ``series`` holds distinct (symbol, timeframe) pairs, typically from the
    configurations. Minute bars are joined to the pairs (a small table, so the
    join is planned on its measured size) and rolled up per series.
    """
    minutes = minute_bars(messages)
    pairs = series.select("symbol", "timeframe").distinct()
    joined = minutes.join(pairs, "symbol")
    return _roll_minutes(joined, ["symbol", "timeframe"], hour_grid_floor("minute_ts", F.col("timeframe"))).select(
        "symbol", "timeframe", "bar_ts", "open", "high", "low", "close", "volume", "tick_count"
    )


def price_bars(messages: DataFrame, series: DataFrame) -> DataFrame:
    """As :func:`series_bars`, but only open, high, low and close.

    Copies of a tick can't change prices, so nothing is de-duplicated. Ticks
    are shuffled once, by instrument and hour: no bar reaches beyond its hour,
    so minutes and all longer bars are built where the hour's ticks are.
    """
    first, last = _first_last("ltp")
    ticks = valid_ticks(messages).select("symbol", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("_hour"), "ts", "seq", "ltp")
    minute = F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute_ts")
    minutes = ticks.repartition("symbol", "_hour").groupBy("symbol", "_hour", minute).agg(
        first.alias("open"), F.max("ltp").alias("high"), F.min("ltp").alias("low"), last.alias("close")
    )
    joined = minutes.join(series.select("symbol", "timeframe").distinct(), "symbol")
    bucket = hour_grid_floor("minute_ts", F.col("timeframe")).alias("bar_ts")
    return joined.groupBy("symbol", "_hour", "timeframe", bucket).agg(*_rolled_prices()).drop("_hour")


def daily_bars(messages: DataFrame) -> DataFrame:
    """One bar per symbol and exchange-local date of ts."""
    minutes = minute_bars(messages).withColumn("date", F.to_date("minute_ts"))
    return minutes.groupBy("symbol", "date").agg(
        F.min_by("open", "minute_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "minute_ts").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    )


def _daily_history(history: DataFrame) -> DataFrame:
    return history.where(F.col("timeframe") == DAILY_TIMEFRAME).withColumn("date", F.to_date("bar_ts"))


def weekly_bars(history: DataFrame) -> DataFrame:
    """Saturday-to-Friday weeks of daily history bars, labelled by the Friday.

    Open is the first non-null open and close the last non-null close of the
    week; partial weeks are kept.
    """
    daily = _daily_history(history).withColumn("week_end", F.next_day(F.date_sub("date", 1), "FRI"))
    return daily.groupBy("symbol", "week_end").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    )


def monthly_bars(history: DataFrame) -> DataFrame:
    """Calendar months of daily history bars, labelled by the last date present.

    Open and close come from the first and last bar of the month even when null.
    """
    daily = _daily_history(history)
    return daily.groupBy("symbol", F.year("date").alias("y"), F.month("date").alias("m")).agg(
        F.max("date").alias("period_end"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
    ).select("symbol", "period_end", "open", "high", "low", "close", "volume")


def recent_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """The n newest bars per (symbol, timeframe), rank 1 the newest.

    A row_number filter, which Spark plans as a per-partition top-n before the
    shuffle, so each series ships at most n rows per input partition.
    """
    w = Window.partitionBy("symbol", "timeframe").orderBy(F.col("bar_ts").desc())
    ranked = bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("symbol", "timeframe", "rank", *BAR_COLUMNS[2:])


def ordered_bars(bars: DataFrame) -> DataFrame:
    """Bars in chronological order with a 0-based position per (symbol, timeframe)."""
    w = Window.partitionBy("symbol", "timeframe").orderBy("bar_ts")
    return bars.select(
        "symbol", "timeframe", (F.row_number().over(w) - 1).cast("int").alias("pos"), *BAR_COLUMNS[2:]
    )


def bars_lookback(bars: DataFrame, as_of, intraday_days: int = 17, daily_days: int = 5) -> DataFrame:
    """Bars inside the strategy's look-back window as of ``as_of``.

    Intraday: from midnight ``intraday_days`` before the as-of date up to
    ``as_of``. Daily: dates from ``daily_days`` before the as-of date through
    the day after it.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    d = F.to_date(t)
    intraday = (F.col("timeframe") != DAILY_TIMEFRAME) & (
        F.col("bar_ts") >= F.date_sub(d, intraday_days).cast("timestamp_ntz")
    ) & (F.col("bar_ts") <= t)
    bar_date = F.to_date("bar_ts")
    daily = (F.col("timeframe") == DAILY_TIMEFRAME) & bar_date.between(F.date_sub(d, daily_days), F.date_add(d, 1))
    return bars.where(intraday | daily).select(*BAR_COLUMNS)


def completed_bars(bars: DataFrame, as_of) -> DataFrame:
    """Bars finished by ``as_of`` (bar_ts + timeframe <= as_of), in series that
    keep at least two of them."""
    t = F.lit(as_of).cast("timestamp_ntz")
    done = bars.where(add_minutes("bar_ts", F.col("timeframe")) <= t)
    w = Window.partitionBy("symbol", "timeframe")
    return done.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= 2).select(*BAR_COLUMNS)


def close_on_date(symbols: DataFrame, history: DataFrame, as_of_date, request_date, window_days: int = 25) -> DataFrame:
    """Daily close of each symbol on ``request_date``; 0 when the date is outside
    the ``window_days`` ending ``as_of_date``, when there is no bar, or when the
    close is null."""
    asof = F.lit(as_of_date).cast("date")
    req = F.lit(request_date).cast("date")
    in_window = (req >= F.date_sub(asof, window_days)) & (req <= asof)
    daily = _daily_history(history).where(F.col("date") == req).where(in_window).groupBy("symbol").agg(
        F.min_by("close", "bar_ts").alias("close")
    )
    wanted = symbols.select("symbol").distinct()
    return wanted.join(daily, "symbol", "left").select(
        "symbol", F.coalesce(F.col("close"), F.lit(0.0)).alias("close")
    )


def last_two(bars: DataFrame, keys: list, as_of) -> DataFrame:
    """The two newest bars finished by ``as_of`` per ``keys`` (which include
    timeframe), side by side: last_* newest, prev_* the one before."""
    t = F.lit(as_of).cast("timestamp_ntz")
    done = bars.where(add_minutes("bar_ts", F.col("timeframe")) <= t)
    w = Window.partitionBy(*keys).orderBy(F.col("bar_ts").desc())
    top = done.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)

    def pick(r, c):
        return F.max(F.when(F.col("_r") == r, F.col(c)))

    return top.groupBy(*keys).agg(
        pick(2, "bar_ts").alias("prev_bar_ts"),
        pick(2, "open").alias("prev_open"),
        pick(2, "close").alias("prev_close"),
        pick(1, "bar_ts").alias("last_bar_ts"),
        pick(1, "open").alias("last_open"),
        pick(1, "close").alias("last_close"),
    ).select(
        *keys,
        "prev_bar_ts", "prev_open", "prev_close",
        F.when(F.col("prev_bar_ts").isNotNull(), bar_color("prev_open", "prev_close")).alias("prev_color"),
        "last_bar_ts", "last_open", "last_close",
        bar_color("last_open", "last_close").alias("last_color"),
    )
