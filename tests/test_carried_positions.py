"""Trades restored from saved state go on where they stopped. All states and prices here are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from barflow.operators.ledger import ConfigPath
from barflow.operators.legacy import open_positions, session_states
from barflow.plans.legacy import  legacy_positional_run
from barflow.session import materialize

FIRST = dt.date(2026, 2, 2)


def saved(stage, lots, **more):
    return {"entry_taken": True, "exited_today": False, "position_state": stage, "entry_price": 100.0,
            "remaining_lots": lots, "initial_sl": 95.0, **more}


def test_a_run_started_again_gives_the_same_later_sessions(spark, sf01, scratch):
    whole = {(r.config_id, r.session_date): r for r in legacy_positional_run(spark, sf01, scratch).collect()}
    dates = sorted({date for _, date in whole})
    after = dates[len(dates) // 2]
    assert any(r.session_date == after and r.entry_taken and not r.exited_today for r in whole.values())
    assert {r.position_state for r in whole.values()} >= {"waiting_entry", "squared_off_stoptime"}
    again = legacy_positional_run(spark, sf01, scratch, after).collect()
    assert {(r.config_id, r.session_date): r for r in again} == {key: r for key, r in whole.items() if key[1] > after}


def test_a_position_meets_only_the_days_a_stage_begins_and_ends(spark, monkeypatch):
    """A long-held position; the ticks it is joined with are counted."""
    hour = lambda day: dt.datetime(2026, 2, day, 10)
    ticks = spark.createDataFrame([(d, "NSE:X", hour(d), 80.0 if d in (9, 12) else 100.0) for d in range(2, 20)], "seq long, symbol string, ts timestamp_ntz, ltp double")
    settings = spark.createDataFrame([("X_0", "NSE:X", 9 * 60, 15 * 60)], "config_id string, symbol string, start_minute int, stop_minute int")
    state = spark.createDataFrame([("X_0", FIRST, "NSE:X", hour(3), 3, dt.datetime(9999, 1, 1))], "config_id string, session_date date, symbol string, from_ts timestamp_ntz, from_seq long, stop_ts timestamp_ntz")
    met, armed = [], ConfigPath._armed

    def counted(self, days):
        met.append(armed(self, days).select("seq"))
        return armed(self, days)

    monkeypatch.setattr(ConfigPath, "_armed", counted)
    (found,) = ConfigPath(ticks, settings).first_after(state, F.col("ltp") <= 90, F.col("ltp") >= 150, "hit").collect()
    assert (found["hit"]["ts"], found["hit"]["is_stop"]) == (hour(9), True)
    assert sorted(r["seq"] for r in met[0].collect()) == [3, 9]
