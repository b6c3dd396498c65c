"""The search for legacy signals reads the feed once. All prices here are made up for the test."""

import datetime as dt

from barflow.plans.legacy import legacy_signal_rows
from barflow.sources.settings import RAW_SETTINGS_SCHEMA
from barflow.sources.ticks import TICK_MESSAGE_SCHEMA


def test_signals_do_not_read_the_feed_again(spark, scratch):
    line = ["4"] + ["5"] * 4 + ["1"] * 4 + ["13.06", "20", "30", "40", "9:15", "15:15", "IO", "positional"]
    spark.createDataFrame([(0, "NSE:A", "5", *line)], RAW_SETTINGS_SCHEMA).write.parquet(f"{scratch}/strategy_settings.parquet")
    start = dt.datetime(2026, 2, 2, 9, 15)
    ticks = [(i, "NSE:A", 100.0 + i, start + dt.timedelta(minutes=i), start, 1, "full") for i in range(5)]
    spark.createDataFrame(ticks, TICK_MESSAGE_SCHEMA).write.parquet(f"{scratch}/tick_messages.parquet")
    found = legacy_signal_rows(spark, scratch)
    assert not [path for path in found.inputFiles() if "tick_messages" in path]
    assert [(r.config_id, r.bar_ts, r.sig_high) for r in found.collect()] == [("NSE:A_0", start, 104.0)]
