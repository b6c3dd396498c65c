"""Signal jobs: patterns, levels and the first signal per configuration and session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import intraday_bars, price_bars
from barflow.operators.sessions import session_calendar
from barflow.operators.signals import (
    bars_asof as asof_op,
    first_bar_seen as first_bar_seen_op,
    first_signals,
    pattern_study as study_op,
    reversal_patterns as patterns_op,
    signal_columns,
    signal_level_rows,
    with_patterns,
)
from barflow.plans import journal, tables
from barflow.plans.ingest import CLEAN_SETTINGS_SQL
from barflow.plans.ticks import SESSION_CALENDAR_SQL
from barflow.session import materialize, materialize_large, scratch_table_path
from barflow.sources.settings import signal_configs

PATTERN_TIMEFRAME = 5


def find_signals(spark: SparkSession, root: str, configs: DataFrame) -> DataFrame:
    """First signal of every session of ``configs``, with all settings columns and the stop time.

    The ticks are read once, into bars. These are stored, as they feed several
    branches of the search and also tell on which dates an instrument trades.
    """
    bars = materialize_large(price_bars(tables.messages(spark, root), configs))
    dates = bars.select("symbol", F.to_date("bar_ts").alias("date")).distinct()
    sessions = materialize(session_calendar(configs, dates))
    return materialize(first_signals(bars, sessions, configs))


def signals_full(spark: SparkSession, root: str) -> DataFrame:
    """Every session's first signal with all settings columns and the stop time."""
    return find_signals(spark, root, signal_configs(tables.settings(spark, root)))


def signal_scan(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """First two-bar reversal signal per configuration and session on tick-built
    bars, with its trigger, initial stop and four-step ladder. Writes the
    signals table and appends one journal record per signal under
    ``out_root``; returns the signals as stored."""
    out = out_root or scratch_table_path(spark, "signals")
    signal_columns(signals_full(spark, root)).write.mode("overwrite").parquet(f"{out}/signals")
    stored = spark.read.parquet(f"{out}/signals")
    journal.append_journal(journal.signal_records(stored), f"{out}/journal")
    return stored


def reversal_patterns(spark: SparkSession, root: str, timeframe: int = PATTERN_TIMEFRAME) -> DataFrame:
    """Every tick-built bar (default 5 minutes) forming a reversal with its predecessor."""
    bars = intraday_bars(tables.messages(spark, root), timeframe)
    return patterns_op(bars, ["symbol"]).select(
        "symbol", "bar_ts", "direction", "open", "high", "low", "close", "prev_high", "prev_low"
    )


def signal_levels(spark: SparkSession, root: str) -> DataFrame:
    """Levels of every reversal bar under every configuration of its series."""
    cfg = signal_configs(tables.settings(spark, root))
    patterned = with_patterns(tables.config_bars(spark, root), ["symbol", "timeframe"])
    return signal_level_rows(patterned.where(F.col("direction").isNotNull()), cfg)


def bars_asof(spark: SparkSession, root: str) -> DataFrame:
    """Latest complete bar and its predecessor at every session's first check."""
    return asof_op(tables.config_bars(spark, root), tables.signal_sessions(spark, root))


def first_bar_seen(spark: SparkSession, root: str) -> DataFrame:
    """The bar each configuration observes at its session's first check."""
    return first_bar_seen_op(bars_asof(spark, root))


def pattern_study(spark: SparkSession, root: str, horizons: Sequence[int] = (1, 3, 10)) -> DataFrame:
    """Whether reversal patterns in the fetched history foretell prices at all:
    moves after them at several horizons, beside those after any bar."""
    return study_op(tables.history(spark, root), list(horizons))


def banded_targets(spark: SparkSession, root: str) -> DataFrame:
    """First-target percentage by price band for non-option configurations:
    1 up to 2000, 0.5 up to 5000, 0.25 above; and the first target it gives."""
    sig = signals_full(spark, root).where(F.col("market") != "IO")
    tp = F.col("trigger_price")
    band = F.when(tp <= 2000, F.lit(1.0)).when(tp <= 5000, F.lit(0.5)).otherwise(F.lit(0.25))
    d = F.when(F.col("direction") == "BUY", F.lit(1)).otherwise(F.lit(-1))
    return sig.select(
        "config_id", "session_date", "trigger_price", band.alias("band_percent"),
        (tp + d * (tp * band / F.lit(100))).alias("t1"),
    )


# Reference SQL (DuckDB) for the first signal of every session: bars at each
# configuration's timeframe from valid ticks, patterns against the previous
# bar of the series, the latest bar complete at the first check (an as-of
# join) or the earliest pattern bar completing before the stop, then levels.
SIGNAL_SCAN_SQL = f"""
WITH cfg AS ({CLEAN_SETTINGS_SQL}), sc AS (
  SELECT * FROM cfg WHERE timeframe IS NOT NULL AND timeframe > 0 AND timeframe <= 60 AND 60 % timeframe = 0
), sess AS (
  SELECT s.* FROM ({SESSION_CALENDAR_SQL}) s WHERE s.config_id IN (SELECT config_id FROM sc)
), t AS (
  SELECT DISTINCT seq, symbol, ltp, ts FROM tick_messages
  WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
), bt AS (
  SELECT t.*, s.timeframe,
    date_trunc('hour', t.ts) + to_minutes(CAST(floor(minute(t.ts) / s.timeframe) * s.timeframe AS BIGINT)) AS bar_ts
  FROM t JOIN (SELECT DISTINCT symbol, timeframe FROM sc) s ON s.symbol = t.symbol
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, timeframe, bar_ts ORDER BY ts, seq) AS fa,
    row_number() OVER (PARTITION BY symbol, timeframe, bar_ts ORDER BY ts DESC, seq DESC) AS la
  FROM bt
), bars AS (
  SELECT symbol, timeframe, bar_ts, max(CASE WHEN fa = 1 THEN ltp END) AS open, max(ltp) AS high,
    min(ltp) AS low, max(CASE WHEN la = 1 THEN ltp END) AS close
  FROM r GROUP BY symbol, timeframe, bar_ts
), p AS (
  SELECT *, bar_ts + to_minutes(timeframe) AS end_ts,
    lag(high) OVER (PARTITION BY symbol, timeframe ORDER BY bar_ts) AS ph,
    lag(low) OVER (PARTITION BY symbol, timeframe ORDER BY bar_ts) AS pl
  FROM bars
), pat AS (
  SELECT *, CASE WHEN close > open AND high < ph AND low < pl THEN 'BUY'
                 WHEN close < open AND high > ph AND low > pl THEN 'SELL' END AS direction
  FROM p
), at_check AS (
  SELECT s.config_id, s.session_date, s.first_check_ts, a.end_ts, a.bar_ts, a.direction, a.high, a.low
  FROM sess s ASOF JOIN pat a ON a.symbol = s.symbol AND a.timeframe = s.timeframe AND a.end_ts <= s.first_check_ts
), cand AS (
  SELECT config_id, session_date, first_check_ts AS signal_ts, end_ts, bar_ts, direction, high, low
  FROM at_check WHERE direction IS NOT NULL
  UNION ALL
  SELECT s.config_id, s.session_date, a.end_ts AS signal_ts, a.end_ts, a.bar_ts, a.direction, a.high, a.low
  FROM sess s JOIN pat a ON a.symbol = s.symbol AND a.timeframe = s.timeframe
  WHERE a.direction IS NOT NULL AND a.end_ts > s.first_check_ts AND a.end_ts < s.stop_ts
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY config_id, session_date ORDER BY end_ts) AS rn FROM cand
  ) WHERE rn = 1
), lv AS (
  SELECT f.config_id, f.session_date, c.symbol, c.timeframe, f.signal_ts, f.bar_ts, f.direction,
    f.high AS sig_high, f.low AS sig_low, c.market,
    CASE WHEN f.direction = 'BUY' THEN 1 ELSE -1 END AS d,
    CASE WHEN f.direction = 'BUY' THEN f.high ELSE f.low END AS x,
    CASE WHEN f.direction = 'BUY' THEN f.low ELSE f.high END AS y,
    c.t1_percent, c.t2_percent, c.t3_percent, c.t4_percent,
    c.sl1_points, c.sl2_points, c.sl3_points, c.sl4_points
  FROM firsts f JOIN sc c ON c.config_id = f.config_id
), tr AS (
  SELECT *,
    x + d * ((CASE WHEN upper(market) = 'IO' THEN sqrt(x) ELSE pow(x, 1.0 / 3) END) * 0.2611) AS trigger_price,
    y - d * ((CASE WHEN upper(market) = 'IO' THEN sqrt(y) ELSE pow(y, 1.0 / 3) END) * 0.2611) AS initial_stop
  FROM lv
), tg AS (
  SELECT *,
    trigger_price + d * (trigger_price * t1_percent / 100) AS t1,
    trigger_price + d * (trigger_price * t2_percent / 100) AS t2,
    trigger_price + d * (trigger_price * t3_percent / 100) AS t3,
    trigger_price + d * (trigger_price * t4_percent / 100) AS t4
  FROM tr
)
SELECT config_id, session_date, symbol, timeframe, signal_ts, bar_ts, direction, sig_high, sig_low,
  trigger_price, initial_stop, t1, t2, t3, t4,
  trigger_price - d * sl1_points AS sl1, t1 - d * sl2_points AS sl2, t2 - d * sl3_points AS sl3,
  t3 - d * sl4_points AS sl4
FROM tg
"""


# Tick bars of every series a signalling configuration uses (timeframe
# dividing 60), first and last tick by (ts, seq).
CONFIG_SERIES_BARS_SQL = f"""
WITH cfg AS ({CLEAN_SETTINGS_SQL}), series AS (
  SELECT DISTINCT symbol, timeframe FROM cfg
  WHERE timeframe IS NOT NULL AND timeframe > 0 AND timeframe <= 60 AND 60 % timeframe = 0
), t AS (
  SELECT DISTINCT seq, symbol, ltp, ts FROM tick_messages
  WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
), bt AS (
  SELECT t.*, s.timeframe,
    date_trunc('hour', t.ts) + to_minutes(CAST(floor(minute(t.ts) / s.timeframe) * s.timeframe AS BIGINT)) AS bar_ts
  FROM t JOIN series s ON s.symbol = t.symbol
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, timeframe, bar_ts ORDER BY ts, seq) AS fa,
    row_number() OVER (PARTITION BY symbol, timeframe, bar_ts ORDER BY ts DESC, seq DESC) AS la
  FROM bt
)
SELECT symbol, timeframe, bar_ts, max(CASE WHEN fa = 1 THEN ltp END) AS open, max(ltp) AS high,
  min(ltp) AS low, max(CASE WHEN la = 1 THEN ltp END) AS close
FROM r GROUP BY symbol, timeframe, bar_ts
"""

# The latest bar complete at each session's first check and the bar before
# it, both within 17 days before the check's date.
BARS_ASOF_SQL = f"""
WITH b AS ({CONFIG_SERIES_BARS_SQL}), p AS (
  SELECT *, bar_ts + to_minutes(timeframe) AS end_ts,
    lag(bar_ts) OVER w AS pb, lag(high) OVER w AS ph, lag(low) OVER w AS pl
  FROM b WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY bar_ts)
), a AS (
  SELECT s.config_id, s.session_date, s.first_check_ts AS probe_ts, p.bar_ts, p.open, p.high, p.low, p.close,
    p.pb, p.ph, p.pl, CAST(CAST(s.first_check_ts AS DATE) - 17 AS TIMESTAMP) AS floor_ts
  FROM ({SESSION_CALENDAR_SQL}) s
  ASOF JOIN p ON p.symbol = s.symbol AND p.timeframe = s.timeframe AND p.end_ts <= s.first_check_ts
)
SELECT config_id, session_date, probe_ts, bar_ts AS last_bar_ts, open AS last_open, high AS last_high,
  low AS last_low, close AS last_close,
  CASE WHEN pb >= floor_ts THEN pb END AS prev_bar_ts, CASE WHEN pb >= floor_ts THEN ph END AS prev_high,
  CASE WHEN pb >= floor_ts THEN pl END AS prev_low
FROM a WHERE bar_ts >= floor_ts
"""

FIRST_BAR_SEEN_SQL = f"""
SELECT config_id, session_date, probe_ts AS observed_ts, last_bar_ts AS bar_ts, last_open AS open,
  last_high AS high, last_low AS low, last_close AS close,
  CASE WHEN last_close > last_open THEN 'GREEN' ELSE 'RED' END AS color
FROM ({BARS_ASOF_SQL})
"""

# The optional first-target band for configurations outside options.
BANDED_TARGETS_SQL = f"""
WITH g AS ({SIGNAL_SCAN_SQL}), cfg AS ({CLEAN_SETTINGS_SQL}), b AS (
  SELECT g.config_id, g.session_date, g.trigger_price, CASE WHEN g.direction = 'BUY' THEN 1 ELSE -1 END AS d,
    CASE WHEN g.trigger_price <= 2000 THEN 1.0 WHEN g.trigger_price <= 5000 THEN 0.5 ELSE 0.25 END AS band_percent
  FROM g JOIN cfg c ON c.config_id = g.config_id WHERE c.market <> 'IO'
)
SELECT config_id, session_date, trigger_price, band_percent,
  trigger_price + d * (trigger_price * band_percent / 100) AS t1
FROM b
"""


def first_signal_sql(bars_sql: str, sessions_sql: str) -> str:
    """The first-signal search over any bar table (symbol, timeframe, bar_ts,
    open, high, low, close) and session table, with levels."""
    return f"""
WITH cfg AS ({CLEAN_SETTINGS_SQL}), sess AS ({sessions_sql}), p AS (
  SELECT *, bar_ts + to_minutes(timeframe) AS end_ts,
    lag(high) OVER w AS ph, lag(low) OVER w AS pl
  FROM ({bars_sql}) WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY bar_ts)
), pat AS (
  SELECT *, CASE WHEN close > open AND high < ph AND low < pl THEN 'BUY'
                 WHEN close < open AND high > ph AND low > pl THEN 'SELL' END AS direction
  FROM p
), at_check AS (
  SELECT s.config_id, s.session_date, s.first_check_ts, a.end_ts, a.bar_ts, a.direction, a.high, a.low
  FROM sess s ASOF JOIN pat a ON a.symbol = s.symbol AND a.timeframe = s.timeframe AND a.end_ts <= s.first_check_ts
), cand AS (
  SELECT config_id, session_date, first_check_ts AS signal_ts, end_ts, bar_ts, direction, high, low
  FROM at_check WHERE direction IS NOT NULL
  UNION ALL
  SELECT s.config_id, s.session_date, a.end_ts, a.end_ts, a.bar_ts, a.direction, a.high, a.low
  FROM sess s JOIN pat a ON a.symbol = s.symbol AND a.timeframe = s.timeframe
  WHERE a.direction IS NOT NULL AND a.end_ts > s.first_check_ts AND a.end_ts < s.stop_ts
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY config_id, session_date ORDER BY end_ts) AS rn FROM cand
  ) WHERE rn = 1
), lv AS (
  SELECT f.config_id, f.session_date, c.symbol, c.timeframe, f.signal_ts, f.bar_ts, f.direction,
    f.high AS sig_high, f.low AS sig_low, c.market, CASE WHEN f.direction = 'BUY' THEN 1 ELSE -1 END AS d,
    CASE WHEN f.direction = 'BUY' THEN f.high ELSE f.low END AS x,
    CASE WHEN f.direction = 'BUY' THEN f.low ELSE f.high END AS y,
    c.t1_percent, c.t2_percent, c.t3_percent, c.t4_percent, c.sl1_points, c.sl2_points, c.sl3_points, c.sl4_points
  FROM firsts f JOIN cfg c ON c.config_id = f.config_id
), tr AS (
  SELECT *,
    x + d * ((CASE WHEN upper(market) = 'IO' THEN sqrt(x) ELSE pow(x, 1.0 / 3) END) * 0.2611) AS trigger_price,
    y - d * ((CASE WHEN upper(market) = 'IO' THEN sqrt(y) ELSE pow(y, 1.0 / 3) END) * 0.2611) AS initial_stop
  FROM lv
), tg AS (
  SELECT *, trigger_price + d * (trigger_price * t1_percent / 100) AS t1,
    trigger_price + d * (trigger_price * t2_percent / 100) AS t2,
    trigger_price + d * (trigger_price * t3_percent / 100) AS t3,
    trigger_price + d * (trigger_price * t4_percent / 100) AS t4
  FROM tr
)
SELECT config_id, session_date, symbol, timeframe, signal_ts, bar_ts, direction, sig_high, sig_low,
  trigger_price, initial_stop, t1, t2, t3, t4,
  trigger_price - d * sl1_points AS sl1, t1 - d * sl2_points AS sl2, t2 - d * sl3_points AS sl3,
  t3 - d * sl4_points AS sl4
FROM tg
"""
