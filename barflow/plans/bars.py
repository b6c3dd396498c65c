"""Bar jobs: tick-built bars, history roll-ups and bar selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import hour_grid_floor
from barflow.operators import bars as ops
from barflow.operators.reconciliation import reconcile_bars
from barflow.operators.sessions import session_calendar
from barflow.operators.signals import first_signals, signal_columns
from barflow.plans import tables
from barflow.plans.ingest import CLEAN_SETTINGS_SQL
from barflow.plans.signals import CONFIG_SERIES_BARS_SQL, first_signal_sql
from barflow.plans.ticks import session_calendar_sql
from barflow.session import materialize, scratch_table_path
from barflow.sources.candles import bars_known_at, read_bar_table, upsert_candles
from barflow.sources.settings import signal_configs
from barflow.sources.ticks import distinct_ticks

DEFAULT_TIMEFRAME = 5


def intraday_bars(spark: SparkSession, root: str, timeframe: int = DEFAULT_TIMEFRAME, offset: int = 0) -> DataFrame:
    """N-minute OHLCV bars (default 5) per instrument from valid ticks."""
    return ops.intraday_bars(tables.messages(spark, root), timeframe, offset)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One OHLCV bar per instrument and exchange-local date from valid ticks."""
    return ops.daily_bars(tables.messages(spark, root))


def candle_history_ingest(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """History payloads merged by key into the bar table; returns the table,
    which holds each bar once with its final values."""
    path = table_path or scratch_table_path(spark, "bar-table")
    upsert_candles(tables.payloads(spark, root), path)
    return read_bar_table(spark, path)


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily history bars rolled into Saturday-to-Friday weeks."""
    return ops.weekly_bars(tables.history(spark, root))


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily history bars rolled into calendar months."""
    return ops.monthly_bars(tables.history(spark, root))


def bars_lookback(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """History bars inside the strategy's look-back window (default as-of:
    12:30 on the date of the last fetch)."""
    as_of = as_of or tables.default_fetch_time(spark, root)
    return ops.bars_lookback(tables.history(spark, root), as_of)


def completed_bars(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Bars as fetched by ``as_of`` that had finished by then, in series with two or more
    (default as-of: 12:30 on the date of the last fetch)."""
    as_of = as_of or tables.default_fetch_time(spark, root)
    return ops.completed_bars(bars_known_at(tables.payloads(spark, root), as_of), as_of)


def recent_bars(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n newest history bars per instrument and timeframe."""
    return ops.recent_bars(tables.history(spark, root), n)


def ordered_bars(spark: SparkSession, root: str) -> DataFrame:
    """History bars with a fresh chronological position per series."""
    return ops.ordered_bars(tables.history(spark, root))


def close_on_date(spark: SparkSession, root: str, as_of_date=None, request_date=None) -> DataFrame:
    """Each configured instrument's daily close on a date (default: a week
    before the last daily bar), zero when there is none."""
    import datetime as dt

    as_of_date = as_of_date or tables.default_history_date(spark, root)
    request_date = request_date or (as_of_date - dt.timedelta(days=7))
    return ops.close_on_date(tables.settings(spark, root), tables.history(spark, root), as_of_date, request_date)


def bars_by_config(spark: SparkSession, root: str) -> DataFrame:
    """Each configuration's fetched bars of its symbol and timeframe."""
    cfg = tables.settings(spark, root).select("config_id", "symbol", "timeframe")
    return cfg.join(tables.history(spark, root), ["symbol", "timeframe"]).select(
        "config_id", "bar_ts", "open", "high", "low", "close", "volume"
    )


def last_two_bars(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each configuration's two latest complete tick-built bars side by side."""
    as_of = as_of or tables.default_as_of(spark, root)
    return last_two_by_config(signal_configs(tables.settings(spark, root)), tables.config_bars(spark, root), as_of)


def last_two_by_config(configs: DataFrame, bars: DataFrame, as_of) -> DataFrame:
    series = ops.last_two(bars, ["symbol", "timeframe"], as_of)
    return configs.select("config_id", "symbol", "timeframe").join(series, ["symbol", "timeframe"]).select(
        "config_id", "prev_bar_ts", "prev_open", "prev_close", "prev_color",
        "last_bar_ts", "last_open", "last_close", "last_color",
    )


def time_buckets(spark: SparkSession, root: str, timeframe: int = DEFAULT_TIMEFRAME) -> DataFrame:
    """Each valid tick's bucket on the hour-restarting grid, for any timeframe."""
    ticks = distinct_ticks(tables.messages(spark, root))
    bucket = hour_grid_floor("ts", timeframe)
    return ticks.select(
        "seq", "ts", bucket.alias("bucket_ts"), F.timestamp_add("MINUTE", F.lit(timeframe), bucket).alias("next_ts")
    )


# Reference SQL (DuckDB) for the tick-built bars at the default timeframe of
# five minutes, and the daily bars: first and last tick by (ts, seq).
FIVE_MINUTE_BARS_SQL = """
WITH t AS (
  SELECT DISTINCT seq, symbol, ltp, ts, qty FROM tick_messages
  WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
), b AS (
  SELECT *, date_trunc('hour', ts) + to_minutes(CAST(floor(minute(ts) / 5) * 5 AS BIGINT)) AS bar_ts FROM t
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY ts, seq) AS fa,
    row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY ts DESC, seq DESC) AS la
  FROM b
)
SELECT symbol, bar_ts,
  max(CASE WHEN fa = 1 THEN ltp END) AS open, max(ltp) AS high, min(ltp) AS low,
  max(CASE WHEN la = 1 THEN ltp END) AS close,
  CAST(sum(coalesce(qty, 0)) AS BIGINT) AS volume, count(*) AS tick_count
FROM r GROUP BY symbol, bar_ts
"""

DAILY_BARS_SQL = """
WITH t AS (
  SELECT DISTINCT seq, symbol, ltp, ts, qty, CAST(ts AS DATE) AS date FROM tick_messages
  WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, date ORDER BY ts, seq) AS fa,
    row_number() OVER (PARTITION BY symbol, date ORDER BY ts DESC, seq DESC) AS la
  FROM t
)
SELECT symbol, date,
  max(CASE WHEN fa = 1 THEN ltp END) AS open, max(ltp) AS high, min(ltp) AS low,
  max(CASE WHEN la = 1 THEN ltp END) AS close, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS volume
FROM r GROUP BY symbol, date
"""

FIVE_MINUTE_BUCKETS_SQL = """
WITH t AS (
  SELECT DISTINCT seq, ts FROM tick_messages
  WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
), b AS (
  SELECT seq, ts, date_trunc('hour', ts) + to_minutes(CAST(floor(minute(ts) / 5) * 5 AS BIGINT)) AS bucket_ts FROM t
)
SELECT seq, ts, bucket_ts, bucket_ts + INTERVAL 5 MINUTE AS next_ts FROM b
"""

# Fetched history: one row per (symbol, timeframe, bar_ts) complete in some
# payload (bar end <= fetched_at), from the latest complete copy. Epoch
# seconds are UTC; exchange time is UTC+05:30 all year.
HISTORY_BARS_SQL = """
WITH c AS (
  SELECT p.request_id, p.symbol, p.fetched_at,
    CASE WHEN p.resolution = 'D' THEN 1440 ELSE CAST(p.resolution AS INTEGER) END AS timeframe,
    unnest(p.candles) AS candle
  FROM candle_payloads p
), r AS (
  SELECT *, TIMESTAMP '1970-01-01 05:30:00' + to_seconds(CAST(candle[1] AS BIGINT)) AS bar_ts FROM c
), k AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, timeframe, bar_ts ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM r WHERE bar_ts + to_minutes(timeframe) <= fetched_at
)
SELECT symbol, timeframe, bar_ts, candle[2] AS open, candle[3] AS high, candle[4] AS low,
  candle[5] AS close, CAST(candle[6] AS BIGINT) AS volume, request_id
FROM k WHERE rn = 1
"""

# Moves after every fetched bar at three horizons, and after reversal patterns.
PATTERN_STUDY_SQL = f"""
WITH b AS (
  SELECT *, row_number() OVER w AS n, lag(high) OVER w AS ph, lag(low) OVER w AS pl
  FROM ({HISTORY_BARS_SQL}) WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY bar_ts)
), m AS (
  SELECT b.timeframe, h.horizon, 100 * (c.close - b.close) / b.close AS move,
    CASE WHEN b.close > b.open AND b.high < b.ph AND b.low < b.pl THEN 'BUY'
         WHEN b.close < b.open AND b.high > b.ph AND b.low > b.pl THEN 'SELL' END AS direction
  FROM b CROSS JOIN (SELECT unnest([1, 3, 10]) AS horizon) h
  JOIN b c ON c.symbol = b.symbol AND c.timeframe = b.timeframe AND c.n = b.n + h.horizon
  WHERE b.close > 0 AND c.close > 0
), d AS (SELECT * FROM (VALUES ('BUY', 1), ('SELL', -1)) v(direction, d))
SELECT m.timeframe, d.direction, m.horizon, count(*) FILTER (WHERE m.direction = d.direction) AS patterns,
  avg(d.d * move) FILTER (WHERE m.direction = d.direction) AS mean_move,
  avg(CAST(d.d * move > 0 AS INTEGER)) FILTER (WHERE m.direction = d.direction) AS hit_share,
  count(*) AS bars, avg(d.d * move) AS base_move, avg(CAST(d.d * move > 0 AS INTEGER)) AS base_share
FROM m CROSS JOIN d GROUP BY m.timeframe, d.direction, m.horizon
HAVING count(*) FILTER (WHERE m.direction = d.direction) > 0
"""

WEEKLY_BARS_SQL = f"""
WITH h AS ({HISTORY_BARS_SQL}), d AS (
  SELECT *, CAST(bar_ts AS DATE) AS date FROM h WHERE timeframe = 1440
), w AS (
  SELECT *, date + CAST((5 - isodow(date) + 7) % 7 AS INTEGER) AS week_end FROM d
)
SELECT symbol, week_end,
  arg_min(open, bar_ts) FILTER (WHERE open IS NOT NULL) AS open,
  max(high) AS high, min(low) AS low,
  arg_max(close, bar_ts) FILTER (WHERE close IS NOT NULL) AS close,
  CAST(sum(volume) AS BIGINT) AS volume
FROM w GROUP BY symbol, week_end
"""

MONTHLY_BARS_SQL = f"""
WITH h AS ({HISTORY_BARS_SQL}), d AS (
  SELECT *, CAST(bar_ts AS DATE) AS date FROM h WHERE timeframe = 1440
), r AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, year(date), month(date) ORDER BY bar_ts) AS fa,
    row_number() OVER (PARTITION BY symbol, year(date), month(date) ORDER BY bar_ts DESC) AS la
  FROM d
)
SELECT symbol, max(date) AS period_end,
  max(CASE WHEN fa = 1 THEN open END) AS open, max(high) AS high, min(low) AS low,
  max(CASE WHEN la = 1 THEN close END) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM r GROUP BY symbol, year(date), month(date)
"""

RECENT_FIVE_BARS_SQL = f"""
WITH h AS ({HISTORY_BARS_SQL}), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY bar_ts DESC) AS INTEGER) AS rank FROM h
)
SELECT symbol, timeframe, rank, bar_ts, open, high, low, close, volume FROM r WHERE rank <= 5
"""

ORDERED_BARS_SQL = f"""
WITH h AS ({HISTORY_BARS_SQL})
SELECT symbol, timeframe,
  CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY bar_ts) - 1 AS INTEGER) AS pos,
  bar_ts, open, high, low, close, volume
FROM h
"""

# Reversal patterns on five-minute tick bars: the previous bar of the symbol,
# across gaps and days; all comparisons strict.
FIVE_MINUTE_PATTERNS_SQL = f"""
WITH b AS ({FIVE_MINUTE_BARS_SQL}), p AS (
  SELECT *, lag(high) OVER (PARTITION BY symbol ORDER BY bar_ts) AS prev_high,
    lag(low) OVER (PARTITION BY symbol ORDER BY bar_ts) AS prev_low
  FROM b
)
SELECT symbol, bar_ts,
  CASE WHEN close > open AND high < prev_high AND low < prev_low THEN 'BUY' ELSE 'SELL' END AS direction,
  open, high, low, close, prev_high, prev_low
FROM p
WHERE (close > open AND high < prev_high AND low < prev_low)
   OR (close < open AND high > prev_high AND low > prev_low)
"""

# Fetched bars of each configuration's symbol and timeframe.
BARS_BY_CONFIG_SQL = f"""
WITH cfg AS ({CLEAN_SETTINGS_SQL}), h AS ({HISTORY_BARS_SQL})
SELECT c.config_id, h.bar_ts, h.open, h.high, h.low, h.close, h.volume
FROM cfg c JOIN h ON h.symbol = c.symbol AND h.timeframe = c.timeframe
"""


# Reference SQL (DuckDB): the default evaluation time, 12:30 on the last date
# with a valid tick, and each configuration's two latest bars complete by then.
DEFAULT_AS_OF_SQL = """
SELECT CAST(max(CAST(ts AS DATE)) AS TIMESTAMP) + INTERVAL 12 HOUR + INTERVAL 30 MINUTE AS t
FROM tick_messages WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
"""

# The default time of history lookups: 12:30 on the date of the last fetch.
DEFAULT_FETCH_TIME_SQL = """
SELECT CAST(CAST(max(fetched_at) AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR + INTERVAL 30 MINUTE AS t FROM candle_payloads
"""

LAST_TWO_BARS_SQL = f"""
WITH a AS ({DEFAULT_AS_OF_SQL}), cfg AS ({CLEAN_SETTINGS_SQL}), b AS ({CONFIG_SERIES_BARS_SQL}), r AS (
  SELECT c.config_id, b.bar_ts, b.open, b.close,
    CASE WHEN b.close > b.open THEN 'GREEN' ELSE 'RED' END AS color,
    row_number() OVER (PARTITION BY c.config_id ORDER BY b.bar_ts DESC) AS rn
  FROM cfg c JOIN b ON b.symbol = c.symbol AND b.timeframe = c.timeframe, a
  WHERE b.bar_ts + to_minutes(b.timeframe) <= a.t
)
SELECT l.config_id, p.bar_ts AS prev_bar_ts, p.open AS prev_open, p.close AS prev_close, p.color AS prev_color,
  l.bar_ts AS last_bar_ts, l.open AS last_open, l.close AS last_close, l.color AS last_color
FROM r l LEFT JOIN r p ON p.config_id = l.config_id AND p.rn = 2
WHERE l.rn = 1
"""


def candle_signal_scan(spark: SparkSession, root: str) -> DataFrame:
    """The same first-signal search on fetched broker bars.

    Sessions fall on the dates on which the configuration's symbol has a bar of
    its timeframe; the predecessor of a bar is the previous stored bar.
    """
    cfg = signal_configs(tables.settings(spark, root))
    bars = tables.history(spark, root).join(cfg.select("symbol", "timeframe").distinct(), ["symbol", "timeframe"])
    dates = bars.select("symbol", "timeframe", F.to_date("bar_ts").alias("date")).distinct()
    sessions = session_calendar(cfg, dates.select("symbol", "date").distinct())
    with_dates = sessions.join(
        dates.withColumnRenamed("date", "session_date"), ["symbol", "timeframe", "session_date"], "left_semi"
    )
    return signal_columns(first_signals(bars, with_dates, cfg))


# The same search on fetched broker bars: sessions fall on the dates on which
# the configuration's symbol has a bar of its timeframe.
CANDLE_SIGNAL_SCAN_SQL = first_signal_sql(
    f"SELECT symbol, timeframe, bar_ts, open, high, low, close FROM ({HISTORY_BARS_SQL})",
    f"""
SELECT s.* FROM ({session_calendar_sql(
        "SELECT * FROM (" + CLEAN_SETTINGS_SQL + ") WHERE timeframe > 0 AND timeframe <= 60 AND 60 % timeframe = 0",
        dates_sql=f"SELECT DISTINCT symbol, CAST(bar_ts AS DATE) AS d FROM ({HISTORY_BARS_SQL})",
    )}) s
WHERE EXISTS (SELECT 1 FROM ({HISTORY_BARS_SQL}) h
  WHERE h.symbol = s.symbol AND h.timeframe = s.timeframe AND CAST(h.bar_ts AS DATE) = s.session_date)
""",
)

# Fetched bars inside the look-back window at the default time: intraday from
# midnight 17 days before, daily from 5 days before through the next day.
BARS_LOOKBACK_SQL = f"""
WITH a AS ({DEFAULT_FETCH_TIME_SQL}), h AS ({HISTORY_BARS_SQL})
SELECT symbol, timeframe, bar_ts, open, high, low, close, volume FROM h, a
WHERE (timeframe <> 1440 AND bar_ts >= CAST(CAST(a.t AS DATE) - 17 AS TIMESTAMP) AND bar_ts <= a.t)
   OR (timeframe = 1440 AND CAST(bar_ts AS DATE) BETWEEN CAST(a.t AS DATE) - 5 AND CAST(a.t AS DATE) + 1)
"""

# Bars as fetched by the default time (latest copy, complete or forming) that
# had finished by then, in series keeping at least two.
COMPLETED_BARS_SQL = f"""
WITH a AS ({DEFAULT_FETCH_TIME_SQL}), c AS (
  SELECT p.request_id, p.symbol, p.fetched_at,
    CASE WHEN p.resolution = 'D' THEN 1440 ELSE CAST(p.resolution AS INTEGER) END AS timeframe,
    unnest(p.candles) AS candle
  FROM candle_payloads p, a WHERE p.fetched_at <= a.t
), r AS (
  SELECT *, TIMESTAMP '1970-01-01 05:30:00' + to_seconds(CAST(candle[1] AS BIGINT)) AS bar_ts FROM c
), k AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, timeframe, bar_ts ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM r
), d AS (
  SELECT symbol, timeframe, bar_ts, candle[2] AS open, candle[3] AS high, candle[4] AS low, candle[5] AS close,
    CAST(candle[6] AS BIGINT) AS volume
  FROM k, a WHERE rn = 1 AND bar_ts + to_minutes(timeframe) <= a.t
)
SELECT symbol, timeframe, bar_ts, open, high, low, close, volume FROM (
  SELECT *, count(*) OVER (PARTITION BY symbol, timeframe) AS cnt FROM d
) WHERE cnt >= 2
"""

# Each configured symbol's daily close a week before the last daily bar; 0
# when missing or null.
CLOSE_ON_DATE_SQL = f"""
WITH h AS ({HISTORY_BARS_SQL}), dd AS (SELECT max(CAST(bar_ts AS DATE)) AS a FROM h WHERE timeframe = 1440),
s AS (SELECT DISTINCT symbol FROM ({CLEAN_SETTINGS_SQL})), x AS (
  SELECT h.symbol, h.close FROM h, dd
  WHERE h.timeframe = 1440 AND CAST(h.bar_ts AS DATE) = dd.a - 7 AND dd.a - 7 >= dd.a - 25
)
SELECT s.symbol, coalesce(x.close, 0.0) AS close FROM s LEFT JOIN x ON x.symbol = s.symbol
"""


def bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Missing bars, bars without ticks and differing closes of the fetched
    history, per instrument, timeframe and date of the feed. The distinct ticks
    are stored, as they are read twice."""
    ticks = distinct_ticks(tables.messages(spark, root)).select("symbol", "ts", "seq", "ltp")
    return reconcile_bars(materialize(tables.history(spark, root)), materialize(ticks))


# Reference SQL (DuckDB): every tick against every bar of its symbol.
BAR_RECONCILIATION_SQL = f"""
WITH b AS MATERIALIZED ({HISTORY_BARS_SQL}), t AS MATERIALIZED (
  SELECT DISTINCT seq, symbol, ltp, ts FROM tick_messages WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
), m AS MATERIALIZED (
  SELECT b.symbol, b.timeframe, b.bar_ts, b.close, t.seq, t.ts, t.ltp
  FROM b JOIN t ON t.symbol = b.symbol AND t.ts >= b.bar_ts AND t.ts < b.bar_ts + to_minutes(b.timeframe)
), l AS (
  SELECT symbol, timeframe, bar_ts, arg_max(ltp, (ts, seq)) AS p FROM m GROUP BY symbol, timeframe, bar_ts
), d AS (
  SELECT b.symbol, b.timeframe, CAST(b.bar_ts AS DATE) AS date, count(*) AS bars,
    count(*) FILTER (WHERE l.p IS NULL) AS empty_bars,
    max(CASE WHEN b.close <> 0 THEN abs(l.p - b.close) / b.close END) AS gap
  FROM b LEFT JOIN l ON l.symbol = b.symbol AND l.timeframe = b.timeframe AND l.bar_ts = b.bar_ts
  GROUP BY b.symbol, b.timeframe, CAST(b.bar_ts AS DATE)
), c AS (
  SELECT symbol, timeframe, CAST(ts AS DATE) AS date, count(DISTINCT seq) AS n FROM m GROUP BY symbol, timeframe, CAST(ts AS DATE)
), n AS (SELECT symbol, CAST(ts AS DATE) AS date, count(*) AS n FROM t GROUP BY symbol, CAST(ts AS DATE))
SELECT s.symbol, s.timeframe, n.date, coalesce(d.bars, 0) AS bars, coalesce(d.empty_bars, 0) AS empty_bars,
  n.n - coalesce(c.n, 0) AS uncovered_ticks, d.gap AS max_close_gap
FROM (SELECT DISTINCT symbol, timeframe FROM b) s JOIN n ON n.symbol = s.symbol
LEFT JOIN d ON d.symbol = s.symbol AND d.timeframe = s.timeframe AND d.date = n.date
LEFT JOIN c ON c.symbol = s.symbol AND c.timeframe = s.timeframe AND c.date = n.date
"""
