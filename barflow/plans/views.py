"""Position and status jobs evaluated at a given time (default: 12:30 on the
last trading date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import add_minutes
from barflow.operators import positions as ops
from barflow.operators.bars import price_bars
from barflow.operators.sessions import session_calendar, trading_dates
from barflow.operators.signals import first_signals
from barflow.plans import tables
from barflow.plans.bars import DEFAULT_AS_OF_SQL, LAST_TWO_BARS_SQL, last_two_by_config
from barflow.plans.ingest import CLEAN_SETTINGS_SQL
from barflow.plans.signals import SIGNAL_SCAN_SQL, signals_full
from barflow.plans.ticks import SESSION_CALENDAR_SQL
from barflow.plans.trades import TRADE_LEDGER_SQL, ledger_events
from barflow.session import materialize, materialize_large, scratch_table_path
from barflow.sources.settings import signal_configs
from barflow.sources.state import read_positions_snapshot, write_positions_snapshot
from barflow.sources.ticks import valid_ticks


def _as_of(spark, root, as_of):
    return as_of or tables.default_as_of(spark, root)


def positions_at(spark: SparkSession, root: str, as_of) -> DataFrame:
    sig = signals_full(spark, root)
    return ops.position_state(sig, ledger_events(spark, root, sig), as_of)


def _prices_at(spark, root, as_of):
    return ops.latest_prices(valid_ticks(tables.messages(spark, root)), as_of)


def position_refresh(spark: SparkSession, root: str, as_of=None, snapshot_path: str | None = None) -> DataFrame:
    """Position state of every signal known at ``as_of``; also written as that
    date's snapshot partition."""
    as_of = _as_of(spark, root, as_of)
    pos = positions_at(spark, root, as_of)
    path = snapshot_path or scratch_table_path(spark, "positions")
    write_positions_snapshot(pos, path, as_of.date())
    return read_positions_snapshot(spark, path, as_of.date()).select(*ops.POSITION_COLUMNS)


def positions_snapshot(spark: SparkSession, root: str, as_of=None, snapshot_path: str | None = None) -> DataFrame:
    """Save the as-of position state as a dated snapshot and read it back."""
    as_of = _as_of(spark, root, as_of)
    path = snapshot_path or scratch_table_path(spark, "positions-snapshot")
    write_positions_snapshot(positions_at(spark, root, as_of), path, as_of.date())
    return read_positions_snapshot(spark, path, as_of.date()).select(
        "snapshot_date", "config_id", "session_date", "stage", "entry_price", "remaining_lots", "exited", "is_flat"
    )


def open_pnl(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unrealised, direction-signed profit of open positions at ``as_of``."""
    as_of = _as_of(spark, root, as_of)
    return ops.open_pnl(positions_at(spark, root, as_of), _prices_at(spark, root, as_of))


def status_detail(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per position: distance to entry, hit flags, initial stop, in-session flag."""
    as_of = _as_of(spark, root, as_of)
    return ops.status_detail(
        positions_at(spark, root, as_of), _prices_at(spark, root, as_of), tables.sessions(spark, root), as_of
    )


def book_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Counts of configurations, signalled, entered and open positions."""
    as_of = _as_of(spark, root, as_of)
    return ops.book_counts(tables.settings(spark, root), positions_at(spark, root, as_of))


def eligible_configs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Sessions of the as-of date that have not signalled yet."""
    as_of = _as_of(spark, root, as_of)
    return ops.eligible_configs(tables.sessions(spark, root), positions_at(spark, root, as_of), as_of)


def status_board(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One status row per configuration with price, lots, profit and last bars.

    After a look at the trading dates, the feed up to ``as_of`` is read once
    into bars, which give the signals, latest prices and last bars; a second
    reading follows only the signals of the board's date.
    """
    dates = materialize(trading_dates(tables.messages(spark, root)))
    as_of = as_of or tables.midday(dates.agg(F.max("date")).first()[0])
    t = F.lit(as_of).cast("timestamp_ntz")
    known = tables.messages(spark, root).where(F.col("ts") <= t)
    settings = tables.settings(spark, root)
    configs = signal_configs(settings)
    # Hourly bars give a price to configurations that can't signal, too.
    series = configs.select("symbol", "timeframe").union(settings.select("symbol", F.lit(60)))
    bars = materialize_large(price_bars(known, series))
    prices = bars.groupBy("symbol").agg(F.max_by("close", "bar_ts").alias("ltp"))
    complete = bars.where(add_minutes("bar_ts", F.col("timeframe")) <= t)
    sessions = materialize(session_calendar(configs, dates).where(F.col("session_date") == F.to_date(t)))
    found = materialize(first_signals(complete, sessions, configs).where(F.col("signal_ts") <= t))
    positions = ops.position_state(found, ledger_events(spark, root, found, known), as_of)
    return ops.status_board(settings, positions, prices, last_two_by_config(configs, complete, as_of), as_of)


# Reference SQL (DuckDB) for the views at the default time (DEFAULT_AS_OF_SQL).
POSITION_REFRESH_SQL = f"""
WITH a AS ({DEFAULT_AS_OF_SQL}), g AS ({SIGNAL_SCAN_SQL}), l AS ({TRADE_LEDGER_SQL}), cfg AS ({CLEAN_SETTINGS_SQL}),
sm AS (
  SELECT l.config_id, l.session_date, arg_max(l.stage, l.event_no) AS last_stage,
    arg_max(l.remaining_lots, l.event_no) AS last_rem,
    max(CASE WHEN l.stage = 'in_position' THEN l.ts END) AS entry_ts,
    max(CASE WHEN l.stage = 'in_position' THEN l.price END) AS entry_price,
    bool_or(l.stage = 't1_hit') AS h1, bool_or(l.stage = 't2_hit') AS h2,
    bool_or(l.stage = 't3_hit') AS h3, bool_or(l.stage = 't4_hit') AS h4
  FROM l, a WHERE l.ts <= a.t GROUP BY l.config_id, l.session_date
), p AS (
  SELECT g.config_id, g.session_date, g.symbol, g.direction, CASE WHEN g.direction = 'BUY' THEN 1 ELSE -1 END AS d,
    coalesce(sm.last_stage, 'waiting_entry') AS stage, sm.entry_ts, sm.entry_price,
    CAST(coalesce(sm.last_rem, c.entry_lots) AS BIGINT) AS remaining_lots, g.trigger_price, g.initial_stop,
    coalesce(sm.entry_price, g.trigger_price) AS base, c.t1_percent, c.t2_percent, c.t3_percent, c.t4_percent,
    coalesce(sm.h1, false) AS t1_hit, coalesce(sm.h2, false) AS t2_hit,
    coalesce(sm.h3, false) AS t3_hit, coalesce(sm.h4, false) AS t4_hit
  FROM g CROSS JOIN a JOIN cfg c ON c.config_id = g.config_id
  LEFT JOIN sm ON sm.config_id = g.config_id AND sm.session_date = g.session_date
  WHERE g.signal_ts <= a.t
)
SELECT config_id, session_date, symbol, direction, stage, entry_ts, entry_price, remaining_lots,
  trigger_price, initial_stop,
  base + d * (base * t1_percent / 100) AS t1, base + d * (base * t2_percent / 100) AS t2,
  base + d * (base * t3_percent / 100) AS t3, base + d * (base * t4_percent / 100) AS t4,
  t1_hit, t2_hit, t3_hit, t4_hit,
  stage IN ('exited_sl1', 'exited_sl2', 'exited_sl3', 'exited_sl4', 't4_hit', 'squared_off_stoptime',
            'expired_stoptime') AS exited,
  entry_price IS NOT NULL AND remaining_lots = 0 AS is_flat
FROM p
"""

_PRICE_AT_SQL = f"""
SELECT symbol, ltp FROM (
  SELECT t.symbol, t.ltp, row_number() OVER (PARTITION BY t.symbol ORDER BY t.ts DESC, t.seq DESC) AS rn
  FROM (SELECT DISTINCT seq, symbol, ltp, ts FROM tick_messages
        WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0) t, ({DEFAULT_AS_OF_SQL}) a
  WHERE t.ts <= a.t
) WHERE rn = 1
"""

OPEN_PNL_SQL = f"""
WITH p AS ({POSITION_REFRESH_SQL}), q AS ({_PRICE_AT_SQL})
SELECT p.config_id, p.session_date, q.ltp, p.entry_price, p.remaining_lots,
  coalesce((q.ltp - p.entry_price) * p.remaining_lots, 0.0) AS price_move_value,
  coalesce(CASE WHEN p.direction = 'BUY' THEN 1 ELSE -1 END * (q.ltp - p.entry_price) * p.remaining_lots, 0.0) AS pnl
FROM p LEFT JOIN q ON q.symbol = p.symbol
WHERE p.entry_price IS NOT NULL AND NOT p.exited
"""

STATUS_DETAIL_SQL = f"""
WITH p AS ({POSITION_REFRESH_SQL}), q AS ({_PRICE_AT_SQL}), s AS ({SESSION_CALENDAR_SQL}), a AS ({DEFAULT_AS_OF_SQL})
SELECT p.config_id, p.session_date, p.stage, q.ltp, p.trigger_price - q.ltp AS distance_to_entry, p.initial_stop,
  p.t1_hit, p.t2_hit, p.t3_hit, p.t4_hit, (s.start_ts <= a.t AND a.t <= s.stop_ts) AS in_session
FROM p CROSS JOIN a LEFT JOIN q ON q.symbol = p.symbol
LEFT JOIN s ON s.config_id = p.config_id AND s.session_date = p.session_date
"""

BOOK_COUNTS_SQL = f"""
WITH p AS ({POSITION_REFRESH_SQL})
SELECT (SELECT count(*) FROM ({CLEAN_SETTINGS_SQL})) AS configs, count(*) AS signalled,
  count(*) FILTER (WHERE entry_price IS NOT NULL) AS entered,
  count(*) FILTER (WHERE entry_price IS NOT NULL AND NOT exited AND NOT is_flat) AS open
FROM p
"""

ELIGIBLE_CONFIGS_SQL = f"""
WITH p AS ({POSITION_REFRESH_SQL}), s AS ({SESSION_CALENDAR_SQL}), a AS ({DEFAULT_AS_OF_SQL})
SELECT s.config_id, s.session_date FROM s, a
WHERE s.session_date = CAST(a.t AS DATE)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.config_id = s.config_id AND p.session_date = s.session_date)
"""

STATUS_BOARD_SQL = f"""
WITH a AS ({DEFAULT_AS_OF_SQL}), cfg AS ({CLEAN_SETTINGS_SQL}), p AS ({POSITION_REFRESH_SQL}), q AS ({_PRICE_AT_SQL}),
b AS ({LAST_TWO_BARS_SQL}), j AS (
  SELECT c.config_id, c.symbol, p.direction, p.entry_price, p.remaining_lots, p.exited, p.config_id IS NOT NULL AS has_pos,
    q.ltp, b.prev_bar_ts, b.prev_color, b.last_bar_ts, b.last_color
  FROM cfg c CROSS JOIN a
  LEFT JOIN p ON p.config_id = c.config_id AND p.session_date = CAST(a.t AS DATE)
  LEFT JOIN q ON q.symbol = c.symbol
  LEFT JOIN b ON b.config_id = c.config_id
)
SELECT config_id, symbol,
  CASE WHEN exited THEN 'exited' WHEN entry_price IS NOT NULL THEN 'in_position'
       WHEN has_pos THEN 'waiting_entry' ELSE 'no_signal' END AS status,
  ltp, remaining_lots,
  CASE WHEN entry_price IS NOT NULL AND ltp IS NOT NULL
       THEN (CASE WHEN direction = 'BUY' THEN 1 ELSE -1 END) * (ltp - entry_price) * remaining_lots
       ELSE 0.0 END AS pnl,
  prev_bar_ts, prev_color, last_bar_ts, last_color
FROM j
"""
