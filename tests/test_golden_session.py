"""The recorded session of five configurations: signals, levels and trades.

Bars, settings and the ticks that caused each event are those of one real
session (instrument names replaced by neutral labels). Prices were logged with
two decimals, so levels are compared within 0.005.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators import ledger
from barflow.operators.signals import first_signals

DAY = dt.date(2025, 12, 29)


def t(hh, mm, ss=0):
    return dt.datetime(2025, 12, 29, hh, mm, ss)


# label, timeframe, entry lots, points per step, lots per step, target %, market
SETTINGS = [
    ("OPT_A", 1, 300, 5.0, 75, (13.6, 13.6, 15.0, 16.0), "IO"),
    ("OPT_B", 1, 300, 5.0, 75, (13.6, 13.6, 15.0, 16.0), "IO"),
    ("OPT_C", 1, 300, 5.0, 75, (13.6, 13.6, 15.0, 16.0), "IO"),
    ("FUT_D", 5, 300, 50.0, 75, (2.0, 3.0, 4.0, 5.0), "UL"),
    ("EQ_E", 5, 4, 10.0, 1, (2.0, 3.0, 4.0, 5.0), "UL"),
]

# label, start, open, high, low, close
BARS = [
    ("OPT_A", t(11, 38), 46.65, 46.75, 45.70, 46.30),
    ("OPT_A", t(11, 39), 46.40, 46.80, 46.25, 46.30),
    ("OPT_B", t(11, 57), 53.30, 55.10, 53.20, 54.75),
    ("OPT_B", t(11, 58), 54.90, 55.20, 53.60, 53.60),
    ("OPT_C", t(11, 43), 88.00, 88.10, 86.25, 86.35),
    ("OPT_C", t(11, 44), 86.30, 87.85, 85.40, 86.50),
    ("FUT_D", t(12, 20), 25998.00, 25998.00, 25980.00, 25982.00),
    ("FUT_D", t(12, 25), 25982.30, 25985.00, 25979.70, 25983.50),
    ("EQ_E", t(12, 55), 964.30, 964.50, 963.55, 964.35),
    ("EQ_E", t(13, 0), 964.45, 964.60, 964.10, 964.35),
]

# label: direction, trigger, initial stop, T1..T4, SL1..SL4
SIGNALS = {
    "OPT_A": ("SELL", 44.47, 48.59, (38.43, 38.43, 37.80, 37.36), (49.47, 43.43, 43.43, 42.80)),
    "OPT_B": ("SELL", 51.69, 57.14, (44.66, 44.66, 43.94, 43.42), (56.69, 49.66, 49.66, 48.94)),
    "OPT_C": ("BUY", 90.30, 82.99, (102.58, 102.58, 103.84, 104.74), (85.30, 97.58, 97.58, 98.84)),
    "FUT_D": ("BUY", 25992.73, 25971.97, (26512.59, 26772.52, 27032.44, 27292.37),
              (25942.73, 26462.59, 26722.52, 26982.44)),
    "EQ_E": ("SELL", 961.52, 967.18, (942.29, 932.68, 923.06, 913.44), (971.52, 952.29, 942.68, 933.06)),
}

# label, time, price, stage after, lots, remaining
TICKS = [
    ("OPT_A", t(12, 23, 19), 44.45, "in_position", 300, 300),
    ("OPT_A", t(12, 34, 37), 38.05, "t1_hit", 75, 225),
    ("OPT_A", t(12, 34, 40), 38.05, "t2_hit", 75, 150),
    ("OPT_A", t(12, 34, 50), 37.35, "t3_hit", 75, 75),
    ("OPT_A", t(12, 34, 52), 37.30, "t4_hit", 75, 0),
    ("OPT_B", t(12, 9, 56), 51.55, "in_position", 300, 300),
    ("OPT_B", t(12, 23, 24), 57.25, "exited_sl1", 300, 0),
    ("OPT_C", t(12, 23, 26), 90.70, "in_position", 300, 300),
    ("OPT_C", t(13, 14, 50), 103.15, "t1_hit", 75, 225),
    ("OPT_C", t(13, 14, 52), 103.20, "t2_hit", 75, 150),
    ("OPT_C", t(13, 16, 43), 104.40, "t3_hit", 75, 75),
    ("OPT_C", t(13, 16, 54), 106.45, "t4_hit", 75, 0),
]


@pytest.fixture(scope="module")
def signals(spark):
    settings = spark.createDataFrame(
        [
            (f"{s}_{i}", s, tf, lots, *(pts,) * 4, *(step,) * 4, *pct, market, "intraday")
            for i, (s, tf, lots, pts, step, pct, market) in enumerate(SETTINGS)
        ],
        "config_id string, symbol string, timeframe int, entry_lots bigint, "
        "sl1_points double, sl2_points double, sl3_points double, sl4_points double, "
        "tgt1_lots bigint, tgt2_lots bigint, tgt3_lots bigint, tgt4_lots bigint, "
        "t1_percent double, t2_percent double, t3_percent double, t4_percent double, "
        "market string, product_type string",
    )
    tf = {s[0]: s[1] for s in SETTINGS}
    bars = spark.createDataFrame(
        [(s, tf[s], ts, o, h, lo, c) for s, ts, o, h, lo, c in BARS],
        "symbol string, timeframe int, bar_ts timestamp_ntz, open double, high double, low double, close double",
    )
    sessions = settings.select(
        "config_id", "symbol", "timeframe", F.lit(DAY).alias("session_date"),
        F.lit(t(11, 40)).cast("timestamp_ntz").alias("start_ts"),
        F.lit(t(14, 0)).cast("timestamp_ntz").alias("stop_ts"),
        F.lit(t(11, 40, 1)).cast("timestamp_ntz").alias("first_check_ts"),
    )
    return first_signals(bars, sessions, settings).cache()


def test_levels_match_the_recorded_signals(signals):
    rows = {r.symbol: r for r in signals.collect()}
    assert set(rows) == set(SIGNALS)
    for label, (direction, trig, stop, targets, stops) in SIGNALS.items():
        r = rows[label]
        assert r.direction == direction
        assert r.trigger_price == pytest.approx(trig, abs=0.005)
        assert r.initial_stop == pytest.approx(stop, abs=0.005)
        for k in range(4):
            assert r[f"t{k + 1}"] == pytest.approx(targets[k], abs=0.005)
            assert r[f"sl{k + 1}"] == pytest.approx(stops[k], abs=0.005)


def test_signal_time_is_first_check_or_bar_end(signals):
    rows = {r.symbol: r.signal_ts for r in signals.collect()}
    # The 11:39 bar closed before the 11:40 start: seen at the first check.
    assert rows["OPT_A"] == t(11, 40, 1)
    # The 11:58 one-minute bar closes at 11:59.
    assert rows["OPT_B"] == t(11, 59)
    assert rows["FUT_D"] == t(12, 30)


def test_ledger_follows_the_recorded_trades(spark, signals):
    ticks = spark.createDataFrame(
        [(s, ts, i, p) for i, (s, ts, p, *_) in enumerate(TICKS)],
        "symbol string, ts timestamp_ntz, seq bigint, ltp double",
    )
    events = ledger.trade_events(ledger.TickPath(ticks), signals).collect()
    got = sorted((e.symbol, e.event_no, e.ts, e.price, e.stage, e.lots, e.remaining_lots) for e in events)
    want = []
    for label in ("OPT_A", "OPT_B", "OPT_C"):
        path = [x for x in TICKS if x[0] == label]
        want += [(label, n + 1, ts, p, st, lots, rem) for n, (_, ts, p, st, lots, rem) in enumerate(path)]
    # The two futures and equity signals never fill and expire at the stop.
    want += [("EQ_E", 1, t(14, 0), None, "expired_stoptime", 4, 4)]
    want += [("FUT_D", 1, t(14, 0), None, "expired_stoptime", 300, 300)]
    assert got == sorted(want)


def test_rebased_targets_follow_the_fill(spark, signals):
    from barflow.functions.levels import ladder_columns

    fills = signals.where(F.col("symbol").isin("OPT_A", "OPT_C")).withColumn(
        "fill", F.when(F.col("symbol") == "OPT_A", F.lit(44.45)).otherwise(F.lit(90.70))
    )
    rows = {r.symbol: r for r in fills.withColumns(ladder_columns(F.col("fill"))).collect()}
    assert [rows["OPT_A"][f"t{k}"] for k in range(1, 5)] == pytest.approx([38.4048, 38.4048, 37.7825, 37.338])
    assert [rows["OPT_C"][f"t{k}"] for k in range(1, 5)] == pytest.approx([103.0352, 103.0352, 104.305, 105.212])
