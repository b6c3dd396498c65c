"""Signals find the price that reaches a level without meeting all prices of a busy instrument. All prices are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators.ledger import ConfigPath, SampledPath, TickPath
from barflow.operators.reconciliation import reconcile_bars

DAY = dt.date(2026, 2, 2)
NINE = dt.datetime(2026, 2, 2, 9)
STATE = "config_id string, session_date date, symbol string, from_ts timestamp_ntz, from_seq long, stop_ts timestamp_ntz"


def at(second):
    return NINE + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def busy(spark):
    """10,000 ticks, one a second; only those at 7,000 and 9,000 seconds are below 90."""
    price = F.when(F.col("id").isin(7000, 9000), 80.0).otherwise(100.0)
    ts = F.timestamp_add("SECOND", F.col("id"), F.lit(NINE).cast("timestamp_ntz"))
    return spark.range(10_000).select(F.col("id").alias("seq"), F.lit("NSE:X").alias("symbol"), ts.alias("ts"), price.alias("ltp")).localCheckpoint()


def paths(spark, ticks):
    hours = spark.createDataFrame([("X_0", "NSE:X", 9 * 60, 15 * 60)], "config_id string, symbol string, start_minute int, stop_minute int")
    end = F.timestamp_add("SECOND", F.lit(1), F.col("ts"))
    runs = ticks.select("symbol", F.col("ts").alias("run_start"), end.alias("run_end"), "ltp")
    return [TickPath(ticks), ConfigPath(ticks, hours), SampledPath(runs)]


def test_a_signal_meets_few_prices_of_a_busy_day(spark, busy, monkeypatch):
    state = spark.createDataFrame([("X_0", DAY, "NSE:X", at(10), 10, at(9900))], STATE)
    for path in paths(spark, busy):
        met, meet = [], path.slots.meet
        monkeypatch.setattr(path.slots, "meet", lambda chosen: met.append(meet(chosen)) or met[-1])
        (hit,) = path.first_after(state, F.col("ltp") <= 90, F.col("ltp") >= 150, "hit").collect()
        assert (hit["hit"]["ts"], hit["hit"]["is_stop"]) == (at(7000), True)
        (ends,) = path.first_and_last(state, F.col("ltp") <= 90).collect()
        assert (ends["entry"]["ts"], ends["last"]["ts"]) == (at(7000), at(9899))
        assert max(m.count() for m in met) < 1000


def test_a_level_reached_only_outside_the_window_is_no_hit(spark, busy):
    # From just after the first low price to just before the second.
    state = spark.createDataFrame([("X_0", DAY, "NSE:X", at(7000), 7000, at(9000))], STATE)
    for path in paths(spark, busy):
        assert path.first_after(state, F.col("ltp") <= 90, F.col("ltp") >= 150, "hit").collect() == []


def test_ticks_meet_bars_once_for_both_results(spark):
    bars = spark.createDataFrame([("NSE:X", 5, NINE, 100.0)], "symbol string, timeframe int, bar_ts timestamp_ntz, close double")
    ticks = spark.createDataFrame([("NSE:X", at(5), 1, 90.0), ("NSE:X", at(400), 2, 95.0)], "symbol string, ts timestamp_ntz, seq long, ltp double")
    found = reconcile_bars(bars, ticks)
    assert [(r.bars, r.empty_bars, r.uncovered_ticks, round(r.max_close_gap, 9)) for r in found.collect()] == [(1, 0, 1, 0.1)]
    # The pairs are stored, so the result's own plan no longer deals bars to slots of time.
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
