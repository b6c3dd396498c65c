"""Backtest figures worked out by hand, and the search over settings."""

import datetime as dt

from pyspark.sql import functions as F

from barflow.operators.ledger import TickPath, trade_events
from barflow.plans import tables

EVENTS = "config_id string, session_date date, event_no int, stage string, direction string, price double, lots long"


def test_an_entry_is_searched_once_for_all_targets(spark, monkeypatch):
    # Made-up prices: entry at 100, then up to 103.
    nine, day = dt.datetime(2026, 2, 2, 9), dt.date(2026, 2, 2)
    ticks = [("NSE:X", nine + dt.timedelta(minutes=m), m, price) for m, price in enumerate([99.0, 100.0, 101.0, 103.0, 102.0])]
    path = TickPath(spark.createDataFrame(ticks, "symbol string, ts timestamp_ntz, seq long, ltp double"))
    signal = {
        "config_id": "X", "session_date": day, "symbol": "NSE:X", "direction": "BUY", "signal_ts": nine, "stop_ts": nine + dt.timedelta(hours=1),
        "trigger_price": 100.0, "initial_stop": 90.0, "entry_lots": 1, "product_type": "intraday",
        **{f"tgt{k}_lots": int(k == 1) for k in range(1, 5)}, **{f"t{k}_percent": 9.0 for k in range(1, 5)}, **{f"sl{k}_points": 1.0 for k in range(1, 5)},
    }
    signals = spark.createDataFrame([signal]).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("signal_ts", "stop_ts")})
    versions = spark.createDataFrame([("X", "near", *[1.0] * 4), ("X", "far", *[3.0] * 4)], "config_id string, version_id string, t1_percent double, t2_percent double, t3_percent double, t4_percent double")
    searched, search = [], path.first_and_last
    monkeypatch.setattr(path, "first_and_last", lambda state, crossed: searched.append(state.count()) or search(state, crossed))
    events = trade_events(path, signals, versions=versions).collect()
    assert searched == [1]
    assert sorted((e.config_id, e.event_no, e.stage, e.price) for e in events) == [
        ("far", 1, "in_position", 100.0), ("far", 2, "t1_hit", 103.0), ("near", 1, "in_position", 100.0), ("near", 2, "t1_hit", 101.0),
    ]
