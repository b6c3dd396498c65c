"""Bars of prices alone. All prices are made up for the test."""

import datetime as dt

from barflow.operators.bars import price_bars

NINE = dt.datetime(2026, 2, 2, 9)


def test_all_bars_of_an_hour_come_from_one_shuffle_of_its_ticks(spark):
    # Minutes after nine; the last two ticks share their time, so the higher seq closes the bar.
    prices = [(0, 100.0), (4, 103.0), (5, 99.0), (59, 101.0), (60, 98.0), (60, 97.0)]
    ticks = [("NSE:X", NINE + dt.timedelta(minutes=m), seq, ltp) for seq, (m, ltp) in enumerate(prices)]
    ticks = spark.createDataFrame(ticks + ticks[:2], "symbol string, ts timestamp_ntz, seq long, ltp double")
    series = spark.createDataFrame([("NSE:X", 5), ("NSE:X", 60), ("NSE:X", 60), ("NSE:Y", 5)], "symbol string, timeframe int")
    bars = price_bars(ticks, series)
    found = {(r.timeframe, (r.bar_ts - NINE).seconds // 60): (r.open, r.high, r.low, r.close) for r in bars.collect()}
    assert found == {
        (5, 0): (100.0, 103.0, 100.0, 103.0), (5, 5): (99.0, 99.0, 99.0, 99.0), (5, 55): (101.0, 101.0, 101.0, 101.0),
        (5, 60): (98.0, 98.0, 97.0, 97.0), (60, 0): (100.0, 103.0, 99.0, 101.0), (60, 60): (98.0, 98.0, 97.0, 97.0),
    }
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = price_bars(ticks, series.hint("broadcast"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    ticks_side = plan.split("BroadcastExchange")[0]
    assert ticks_side.count("Exchange hashpartitioning") == 1
