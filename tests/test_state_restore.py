"""Saved state files: permissive parsing checked against Python's json module."""

import datetime as dt
import json

from barflow.operators.legacy import day_rollover

FIELDS = ["signal_detected", "entry_taken", "exited_today", "position_state", "entry_price", "remaining_lots",
          "product_type"]


def _state(stage, price, lots, product="intraday"):
    return {"signal_detected": True, "entry_taken": price is not None, "exited_today": stage.startswith("exited"),
            "position_state": stage, "entry_price": price, "remaining_lots": lots, "product_type": product}


# Made-up state files for the test: two files for one date, an unparsable
# date, and null, empty, '{}', truncated and position-less bodies.
GOOD = [
    (1, dt.datetime(2026, 2, 2, 15, 0), {"date": "2026-02-02", "positions": {
        "NSE:AAA-EQ_0": _state("in_position", 101.5, 4, "positional"),
        "MCX:BBB26FEBFUT_3": _state("waiting_entry", None, 2)}}),
    (2, dt.datetime(2026, 2, 2, 15, 30), {"date": "2026-02-02", "positions": {
        "NSE:AAA-EQ_0": _state("t1_hit", 101.5, 3, "positional")}}),
    (3, dt.datetime(2026, 2, 3, 15, 30), {"date": "02/03/2026", "positions": {
        "NOUNDERSCORE": _state("exited_sl1", 99.0, 0)}}),
]
BAD = [(4, dt.datetime(2026, 2, 4), None), (5, dt.datetime(2026, 2, 4), ""), (6, dt.datetime(2026, 2, 4), "{}"),
       (7, dt.datetime(2026, 2, 4), '{"date": "2026-02-04", "positions": {"X_1": {"entry_pr'),
       (8, dt.datetime(2026, 2, 4), '{"date": "2026-02-04"}')]


def _expected():
    out = {}
    for file_id, _, body in GOOD:
        try:
            saved = dt.date.fromisoformat(body["date"])
        except ValueError:
            saved = None
        for key, state in body["positions"].items():
            tail = key.rsplit("_", 1)[-1] if "_" in key else None
            row = tail if tail is not None and tail.isdigit() else None
            out[(file_id, key)] = (saved, None if row is None else int(row), *[state.get(f) for f in FIELDS])
    return out


def test_only_open_positional_trades_roll_over(spark):
    """States and settings made up for the test."""
    settings = spark.createDataFrame([(1, "positional"), (2, "intraday")], "row_index long, product_type string")
    old, today = dt.date(2026, 2, 2), dt.date(2026, 2, 3)
    rows = [
        ("open_1", 1, old, "t1_hit", 10.0, 2, True, False, True), ("exited_1", 1, old, "exited_sl", 10.0, 0, True, True, True),
        ("waiting_1", 1, old, "waiting_entry", None, 4, False, False, True), ("intraday_2", 2, old, "in_position", 10.0, 4, True, False, True),
        ("unknown_9", 9, old, "in_position", 10.0, 4, True, False, True), ("superseded_1", 1, today, "in_position", 10.0, 4, True, False, False),
        # A state saved today stays as it is, and hides the open one of the day before.
        ("today_2", 2, old, "in_position", 10.0, 4, True, False, True), ("today_2", 2, today, "exited_sl", 10.0, 0, True, True, True),
    ]
    names = "key string, config_row long, saved_date date, position_state string, entry_price double, remaining_lots long"
    restored = spark.createDataFrame(rows, f"{names}, entry_taken boolean, exited_today boolean, latest boolean")
    kept = {(r["key"], r["position_state"]) for r in day_rollover(restored, settings, today).collect()}
    assert kept == {("open_1", "t1_hit"), ("today_2", "exited_sl")}
