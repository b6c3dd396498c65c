"""Edge cases of the rules, each on a few rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.functions.time import hour_grid_floor
from barflow.operators import ledger
from barflow.operators.sessions import in_session_ticks, session_calendar

DAY = dt.date(2026, 2, 2)


def at(hh, mm, ss=0, day=DAY):
    return dt.datetime.combine(day, dt.time(hh, mm, ss))


@pytest.mark.parametrize(
    "ts,tf,offset,want",
    [
        (at(13, 17), 10, 0, at(13, 10)),
        (at(13, 58), 7, 0, at(13, 56)),
        (at(13, 17), 120, 0, at(13, 0)),
        (at(9, 24, 59), 10, 5, at(9, 15)),
        (at(9, 25, 0), 10, 5, at(9, 25)),
    ],
)
def test_hour_grid_floor(spark, ts, tf, offset, want):
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    assert df.select(hour_grid_floor("ts", tf, offset).alias("b")).first().b == want


def _settings(spark, rows):
    return spark.createDataFrame(
        rows, "config_id string, symbol string, timeframe int, start_minute int, stop_minute int"
    )


def test_session_wrapping_midnight_keeps_ticks_to_the_stop_inclusive(spark):
    cfg = _settings(spark, [("C_0", "NSE:X", 5, 22 * 60, 2 * 60)])
    day2 = DAY + dt.timedelta(days=1)
    ticks = spark.createDataFrame(
        [(1, "NSE:X", at(23, 0), 10.0), (2, "NSE:X", at(2, 0, 0, day2), 11.0), (3, "NSE:X", at(2, 0, 1, day2), 12.0)],
        "seq bigint, symbol string, ts timestamp_ntz, ltp double",
    )
    got = {r.seq: r.session_date for r in in_session_ticks(cfg, ticks).collect()}
    assert got == {1: DAY, 2: DAY}


def test_session_bounds(spark):
    cfg = _settings(spark, [("W_0", "NSE:X", 5, 22 * 60, 2 * 60), ("N_1", "NSE:X", 5, None, None)])
    dates = spark.createDataFrame([("NSE:X", DAY)], "symbol string, date date")
    rows = {(r.config_id, r.session_date): r for r in session_calendar(cfg, dates).collect()}
    wrap = rows[("W_0", DAY)]
    assert (wrap.start_ts, wrap.stop_ts) == (at(22, 0), at(2, 0, day=DAY + dt.timedelta(days=1)))
    assert wrap.first_check_ts == at(22, 0, 1)
    # The day before also opens a session that ends on this date.
    assert ("W_0", DAY - dt.timedelta(days=1)) in rows
    open_ended = rows[("N_1", DAY)]
    assert (open_ended.start_ts, open_ended.stop_ts) == (at(0, 0), at(0, 0, day=DAY + dt.timedelta(days=1)))


def _signal(spark, direction="BUY", trigger=100.0, stop=95.0, lots=(4, 1, 1, 1, 1), pct=(1.0, 2.0, 3.0, 4.0),
            pts=(10.0, 1.0, 1.0, 1.0)):
    row = {
        "config_id": "C_0", "session_date": DAY, "symbol": "NSE:X", "direction": direction,
        "signal_ts": at(10, 0), "stop_ts": at(15, 0), "trigger_price": trigger, "initial_stop": stop,
        "entry_lots": lots[0], "product_type": "intraday",
        **{f"tgt{k}_lots": lots[k] for k in range(1, 5)},
        **{f"t{k}_percent": pct[k - 1] for k in range(1, 5)},
        **{f"sl{k}_points": pts[k - 1] for k in range(1, 5)},
    }
    schema = (
        "config_id string, session_date date, symbol string, direction string, signal_ts timestamp_ntz, "
        "stop_ts timestamp_ntz, trigger_price double, initial_stop double, entry_lots bigint, product_type string, "
        + ", ".join(f"tgt{k}_lots bigint" for k in range(1, 5)) + ", "
        + ", ".join(f"t{k}_percent double" for k in range(1, 5)) + ", "
        + ", ".join(f"sl{k}_points double" for k in range(1, 5))
    )
    return spark.createDataFrame([tuple(row[f.split()[0]] for f in schema.split(", "))], schema)


def _ticks(spark, prices):
    return spark.createDataFrame(
        [("NSE:X", ts, i, p) for i, (ts, p) in enumerate(prices)], "symbol string, ts timestamp_ntz, seq bigint, ltp double"
    )


def _stages(events):
    return [(e.stage, e.lots, e.remaining_lots) for e in sorted(events.collect(), key=lambda e: e.event_no)]


def test_a_price_below_sl1_but_above_the_initial_stop_does_not_exit(spark):
    # SL1 = trigger - 10 = 90 is computed but never tested; the initial stop is 85.
    sig = _signal(spark, stop=85.0)
    ticks = _ticks(spark, [(at(10, 1), 100.5), (at(10, 2), 89.0)])
    assert _stages(ledger.trade_events(ledger.TickPath(ticks), sig)) == [
        ("in_position", 4, 4), ("squared_off_stoptime", 4, 0)]


def test_zero_first_step_lots_block_every_target(spark):
    sig = _signal(spark, lots=(4, 0, 1, 1, 1))
    ticks = _ticks(spark, [(at(10, 1), 100.0), (at(10, 2), 120.0), (at(10, 3), 121.0)])
    assert _stages(ledger.trade_events(ledger.TickPath(ticks), sig)) == [
        ("in_position", 4, 4), ("squared_off_stoptime", 4, 0)]


def test_the_fill_tick_cannot_also_exit(spark):
    sig = _signal(spark)
    ticks = _ticks(spark, [(at(10, 1), 150.0)])
    assert _stages(ledger.trade_events(ledger.TickPath(ticks), sig)) == [
        ("in_position", 4, 4), ("squared_off_stoptime", 4, 0)]


def test_partial_exits_that_use_up_the_lots_leave_nothing_to_square_off(spark):
    sig = _signal(spark, lots=(2, 1, 1, 1, 1))
    ticks = _ticks(spark, [(at(10, 1), 100.0), (at(10, 2), 101.5), (at(10, 3), 102.5), (at(10, 4), 110.0)])
    assert _stages(ledger.trade_events(ledger.TickPath(ticks), sig)) == [
        ("in_position", 2, 2), ("t1_hit", 1, 1), ("t2_hit", 1, 0)]


def test_a_signal_without_ticks_expires_at_the_stop(spark):
    sig = _signal(spark, direction="SELL", trigger=100.0, stop=105.0)
    ticks = _ticks(spark, [(at(9, 0), 90.0)])
    (e,) = ledger.trade_events(ledger.TickPath(ticks), sig).collect()
    assert (e.stage, e.ts, e.price) == ("expired_stoptime", at(15, 0), None)


def test_stops_win_ties_with_targets(spark):
    # A zero-point step puts the T1 stop on T1 itself: 101 is both T2's stop
    # side and nowhere near T2, so the stop closes the rest.
    sig = _signal(spark, pts=(10.0, 0.0, 1.0, 1.0))
    ticks = _ticks(spark, [(at(10, 1), 100.0), (at(10, 2), 101.0), (at(10, 3), 101.0)])
    assert _stages(ledger.trade_events(ledger.TickPath(ticks), sig)) == [
        ("in_position", 4, 4), ("t1_hit", 1, 3), ("exited_sl2", 3, 0)]


def test_empty_input_gives_an_empty_ledger_with_its_columns(spark):
    sig = _signal(spark).where(F.lit(False))
    ticks = _ticks(spark, [(at(10, 1), 100.0)])
    ev = ledger.trade_events(ledger.TickPath(ticks), sig)
    assert ev.count() == 0
    assert ev.columns == ledger.EVENT_COLUMNS
