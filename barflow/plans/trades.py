"""Trade jobs: the ledger and its views (entries, exits, square-offs, expiries),
order requests, the sampled-price ledger and the audit journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.levels import direction_sign, ladder_columns
from barflow.operators import ledger
from barflow.operators.orders import order_intents as intents_op
from barflow.operators.positions import stage_counts as stage_counts_op
from barflow.operators.ranking import rank_within
from barflow.operators.sampling import price_runs
from barflow.plans import journal, tables
from barflow.plans.ingest import CLEAN_SETTINGS_SQL
from barflow.plans.signals import SIGNAL_SCAN_SQL, first_bar_seen, signals_full
from barflow.plans.ticks import SESSION_CALENDAR_SQL
from barflow.session import materialize_large, scratch_table_path
from barflow.sources.ticks import distinct_ticks, valid_ticks

KEY = ledger.KEY


def ledger_events(
    spark: SparkSession, root: str, signals: DataFrame | None = None, messages: DataFrame | None = None,
    versions: DataFrame | None = None,
) -> DataFrame:
    """The ledger of ``signals`` (default: all) in ``messages`` (default: the whole feed), for all ``versions`` of their
    targets if given. Prices of the days on which a signal can act are stored once, and every stage reads those."""
    signals = signals if signals is not None else signals_full(spark, root)
    return ledger.trade_events(signal_day_path(messages or tables.messages(spark, root), signals), signals, versions=versions)


def signal_day_path(messages: DataFrame, signals: DataFrame) -> ledger.TickPath:
    """The prices of the days on which one of ``signals`` can act, stored once."""
    days = signals.select("symbol", ledger.window_days("signal_ts", "stop_ts").alias("_d")).distinct()
    return ledger.TickPath(valid_ticks(messages), days)


def armed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each signal's valid ticks from its signal time up to its session stop,
    numbered by (ts, seq)."""
    sig = signals_full(spark, root).select(*KEY, "symbol", "signal_ts", "stop_ts")
    return rank_within(distinct_ticks(tables.messages(spark, root)), sig)


def entry_fills(spark: SparkSession, root: str, signals: DataFrame | None = None) -> DataFrame:
    """The first armed tick crossing each signal's trigger, with its price."""
    sig = signals if signals is not None else signals_full(spark, root)
    path = signal_day_path(tables.messages(spark, root), sig)
    d = direction_sign()
    start = sig.select(
        *KEY, "symbol", "trigger_price", "entry_lots", d.alias("d"), F.col("signal_ts").alias("from_ts"), "stop_ts"
    )
    crossed = (F.col("entry_lots") > 0) & (F.col("d") * F.col("ltp") >= F.col("d") * F.col("trigger_price"))
    found = path.first_and_last(start, crossed).where(F.col("entry").isNotNull())
    return found.join(sig.select(*KEY, "entry_lots"), KEY).select(
        *KEY, F.col("entry.ts").alias("entry_ts"), F.col("entry.seq").alias("seq"),
        F.col("entry.ltp").alias("fill_price"), F.col("entry_lots").cast("long").alias("lots"),
    )


def _events_with_fill(spark: SparkSession, root: str):
    sig = signals_full(spark, root)
    ev = ledger_events(spark, root, sig)
    fills = ev.where(F.col("stage") == "in_position").select(*KEY, F.col("price").alias("entry_price"))
    return sig, ev, fills


def stop_exits(spark: SparkSession, root: str) -> DataFrame:
    """Stop-loss exits with the stop level that was active."""
    sig, ev, fills = _events_with_fill(spark, root)
    stops = ev.where(F.col("stage").isin(*ledger.EXIT_STAGES))
    j = stops.join(fills, KEY).join(
        sig.select(*KEY, "initial_stop", *[f"t{k}_percent" for k in range(1, 5)], *[f"sl{k}_points" for k in range(1, 5)]),
        KEY,
    )
    lad = ladder_columns(F.col("entry_price"), prefix="r")
    j = j.withColumns({k: v for k, v in lad.items() if k.startswith("rt")})
    d = direction_sign()
    level = (
        F.when(F.col("stage") == "exited_sl1", F.col("initial_stop"))
        .when(F.col("stage") == "exited_sl2", F.col("rt1") - d * F.col("sl2_points"))
        .when(F.col("stage") == "exited_sl3", F.col("rt2") - d * F.col("sl3_points"))
        .otherwise(F.col("rt3") - d * F.col("sl4_points"))
    )
    return j.select(*KEY, "ts", "stage", "price", level.alias("stop_level"), "lots")


def partial_exits(spark: SparkSession, root: str) -> DataFrame:
    """Target exits at T1 to T3, each closing its step's lots."""
    ev = ledger_events(spark, root)
    return ev.where(F.col("stage").isin("t1_hit", "t2_hit", "t3_hit")).select(
        *KEY, "stage", "ts", "price", "lots", "remaining_lots"
    )


def final_exits(spark: SparkSession, root: str) -> DataFrame:
    """Exits at T4, closing everything left."""
    ev = ledger_events(spark, root)
    return ev.where(F.col("stage") == "t4_hit").select(*KEY, "ts", "price", "lots")


def square_offs(spark: SparkSession, root: str) -> DataFrame:
    """Positions still open at the session stop, closed at the last price seen."""
    ev = ledger_events(spark, root)
    return ev.where(F.col("stage") == "squared_off_stoptime").select(*KEY, "ts", "price", "lots")


def expired_signals(spark: SparkSession, root: str) -> DataFrame:
    """Signals never filled before their session stop."""
    sig = signals_full(spark, root)
    unfilled = sig.join(entry_fills(spark, root, sig), KEY, "left_anti")
    return unfilled.select(*KEY, F.col("stop_ts").alias("ts"), "direction", "trigger_price")


def rebased_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each filled position's ladder recomputed from its fill price."""
    sig = signals_full(spark, root)
    fills = entry_fills(spark, root, sig).select(*KEY, F.col("fill_price").alias("entry_price"))
    j = fills.join(sig, KEY)
    return j.withColumns(ladder_columns(F.col("entry_price"))).select(
        *KEY, "entry_price", "initial_stop", "t1", "t2", "t3", "t4", "sl1", "sl2", "sl3", "sl4"
    )


def order_intents(spark: SparkSession, root: str) -> DataFrame:
    """A flat market-order request for every entry and exit of the ledger."""
    return intents_op(ledger_events(spark, root), tables.settings(spark, root))


def sampled_trade_ledger(spark: SparkSession, root: str, step: int = 1) -> DataFrame:
    """The ledger run on prices sampled once per step, as a polling process
    would see them: one held price can advance several stages on successive
    samples. The runs of equal prices on days with a signal are stored once."""
    sig = signals_full(spark, root)
    sessions = sig.select("symbol", "session_date", F.col("signal_ts").alias("start_ts"), "stop_ts").distinct()
    days = sessions.select("symbol", ledger.window_days("session_date", "stop_ts").alias("_d")).distinct()
    ticks = valid_ticks(tables.messages(spark, root)).select("symbol", "ts", "seq", "ltp", F.to_date("ts").alias("_d"))
    runs = materialize_large(price_runs(ticks.join(days, ["symbol", "_d"], "left_semi"), sessions, step))
    ev = ledger.trade_events(ledger.SampledPath(runs, step), sig)
    return ev.select(*KEY, "event_no", "ts", "stage", "price", "lots", "remaining_lots")


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per session date: signals, buys and how the signals ended."""
    sig = signals_full(spark, root)
    return stage_counts_op(sig, ledger_events(spark, root, sig))


def publish_ledger(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the trade_events table (partitioned by session date), an order
    request for every fill, and journal records for entries and exits, under
    ``out_root``; returns trade_events as stored."""
    out = out_root or scratch_table_path(spark, "ledger")
    sig = signals_full(spark, root)
    events = ledger_events(spark, root, sig).select(*ledger.EVENT_COLUMNS)
    events.write.mode("overwrite").partitionBy("session_date").parquet(f"{out}/trade_events")
    stored = spark.read.schema(events.schema).parquet(f"{out}/trade_events").select(*ledger.EVENT_COLUMNS)
    intents_op(stored, tables.settings(spark, root)).write.mode("overwrite").parquet(f"{out}/order_intents")
    journal.append_journal(journal.event_records(stored), f"{out}/journal")
    return stored


def trade_ledger(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every signal followed through the ticks: entries, target and stop exits,
    square-offs and expiries, with lots and stage after each event. Publishes
    the ledger's tables and returns trade_events as stored."""
    return publish_ledger(spark, root, out_root)


def journal_records(spark: SparkSession, root: str) -> DataFrame:
    """First-bar, signal and ledger records in the journal's shape."""
    sig = signals_full(spark, root)
    ev = ledger_events(spark, root, sig)
    symbols = tables.settings(spark, root).select("config_id", "symbol")
    first = journal.first_bar_records(first_bar_seen(spark, root).join(symbols, "config_id", "left"))
    return first.unionByName(journal.signal_records(sig)).unionByName(journal.event_records(ev))


def trade_journal(spark: SparkSession, root: str, journal_path: str | None = None) -> DataFrame:
    """Append the run's journal records and return the journal as read back."""
    path = journal_path or scratch_table_path(spark, "trade-journal")
    records = journal_records(spark, root)
    journal.append_journal(records, path)
    return spark.read.schema(records.schema).parquet(path).select(*journal.JOURNAL_COLUMNS)


TICK_PRICES_SQL = """
SELECT DISTINCT seq, symbol, ltp, ts FROM tick_messages
WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
"""

# The price path sampled once a second: every whole second from a date's first
# tick (rounded up) to its last (rounded up), and every second of a session from
# the first tick since its date began, with the price of the last tick before.
SAMPLED_PRICES_SQL = f"""
WITH t AS (
  SELECT DISTINCT seq, symbol, ltp, ts, CAST(ts AS DATE) AS d,
    date_trunc('second', ts + INTERVAL 999999 MICROSECOND) AS g FROM tick_messages
  WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0
), span AS (
  SELECT symbol, d, min(g) AS g0, max(g) AS g1 FROM t GROUP BY symbol, d
), since AS (
  SELECT s.symbol, s.start_ts, s.stop_ts, min(span.g0) AS g0
  FROM (SELECT DISTINCT symbol, session_date, start_ts, stop_ts FROM ({SESSION_CALENDAR_SQL})) s
  JOIN span ON span.symbol = s.symbol AND span.d >= s.session_date GROUP BY s.symbol, s.session_date, s.start_ts, s.stop_ts
), grid AS (
  SELECT symbol, unnest(generate_series(g0, g1, INTERVAL 1 SECOND)) AS g FROM span
  UNION
  SELECT symbol, unnest(generate_series(greatest(g0, start_ts), stop_ts - INTERVAL 1 SECOND, INTERVAL 1 SECOND)) FROM since
), o AS (
  SELECT symbol, ts, arg_max(ltp, seq) AS ltp FROM t GROUP BY symbol, ts
)
SELECT 0 AS seq, grid.symbol, o.ltp, grid.g AS ts
FROM grid ASOF JOIN o ON o.symbol = grid.symbol AND o.ts <= grid.g
"""


def _ledger_sql(signal_sql: str, session_sql: str, settings_sql: str, prices_sql: str | None = None) -> str:
    """Reference SQL (DuckDB) for the ledger: the entry, then per stage the
    first later tick that hits the stage's stop or (guarded) target, then the
    session-close event; one CTE per stage."""
    stages = []
    prev = "e0"
    for k in range(1, 5):
        stop = "initial_stop" if k == 1 else f"rt{k - 1} - d * sl{k}_points"
        guard = "true" if k == 4 else f"tgt{k}_lots > 0 AND tgt{k}_lots <= rem{k}"
        alive = f"{prev}_stop = false AND rem{k} > 0" if k > 1 else f"rem{k} > 0"
        stages.append(f"""
, c{k} AS (
  SELECT l.config_id, l.session_date, a.ts, a.seq, a.ltp,
    (l.d * a.ltp <= l.d * ({stop})) AS is_stop,
    row_number() OVER (PARTITION BY l.config_id, l.session_date ORDER BY a.ts, a.seq) AS rn
  FROM lv l JOIN arm a ON a.config_id = l.config_id AND a.session_date = l.session_date
  WHERE l.{prev}_ts IS NOT NULL AND {alive.replace(f"{prev}_stop", f"l.{prev}_stop").replace(f"rem{k}", f"l.rem{k}")}
    AND (a.ts > l.{prev}_ts OR (a.ts = l.{prev}_ts AND a.seq > l.{prev}_seq))
    AND (l.d * a.ltp <= l.d * ({stop}) OR (({guard}) AND l.d * a.ltp >= l.d * l.rt{k}))
), s{k} AS (SELECT * FROM c{k} WHERE rn = 1)
, lv_{k} AS (
  SELECT l.* EXCLUDE (e{k}_ts, e{k}_seq, e{k}_ltp, e{k}_stop),
    s.ts AS e{k}_ts, s.seq AS e{k}_seq, s.ltp AS e{k}_ltp, s.is_stop AS e{k}_stop
  FROM lv l LEFT JOIN s{k} s ON s.config_id = l.config_id AND s.session_date = l.session_date
)""".replace("FROM lv l", f"FROM lv{'' if k == 1 else '_' + str(k - 1)} l"))
        prev = f"e{k}"
    events = []
    for k in range(1, 5):
        lots = f"rem{k}" if k == 4 else f"tgt{k}_lots"
        events.append(f"""
  SELECT config_id, session_date, symbol, direction, {k} AS stage_no, e{k}_ts AS ts,
    CASE WHEN e{k}_stop THEN 'exited_sl{k}' ELSE 't{k}_hit' END AS stage, e{k}_ltp AS price,
    CASE WHEN e{k}_stop THEN rem{k} ELSE {lots} END AS lots,
    CASE WHEN e{k}_stop THEN 0 ELSE rem{k} - {lots} END AS remaining_lots
  FROM fin WHERE e{k}_ts IS NOT NULL""")
    open_lots = (
        "CASE WHEN e4_ts IS NOT NULL THEN 0 WHEN e3_ts IS NOT NULL THEN (CASE WHEN e3_stop THEN 0 ELSE rem4 END) "
        "WHEN e2_ts IS NOT NULL THEN (CASE WHEN e2_stop THEN 0 ELSE rem3 END) "
        "WHEN e1_ts IS NOT NULL THEN (CASE WHEN e1_stop THEN 0 ELSE rem2 END) ELSE rem1 END"
    )
    nulls = ", ".join(
        f"CAST(NULL AS TIMESTAMP) AS e{k}_ts, CAST(NULL AS BIGINT) AS e{k}_seq, CAST(NULL AS DOUBLE) AS e{k}_ltp, "
        f"CAST(NULL AS BOOLEAN) AS e{k}_stop" for k in range(1, 5)
    )
    return f"""
WITH cfg AS ({settings_sql}), sig AS (
  SELECT g.*, s.stop_ts, c.entry_lots, c.tgt1_lots, c.tgt2_lots, c.tgt3_lots,
    c.t1_percent, c.t2_percent, c.t3_percent, c.t4_percent,
    c.sl1_points, c.sl2_points, c.sl3_points, c.sl4_points,
    CASE WHEN g.direction = 'BUY' THEN 1 ELSE -1 END AS d
  FROM ({signal_sql}) g JOIN ({session_sql}) s ON s.config_id = g.config_id AND s.session_date = g.session_date
  JOIN cfg c ON c.config_id = g.config_id
), t AS ({prices_sql or TICK_PRICES_SQL}), arm AS (
  SELECT s.config_id, s.session_date, t.ts, t.seq, t.ltp
  FROM sig s JOIN t ON t.symbol = s.symbol AND t.ts >= s.signal_ts AND t.ts < s.stop_ts
), last_tick AS (
  SELECT config_id, session_date, ltp AS last_ltp FROM (
    SELECT *, row_number() OVER (PARTITION BY config_id, session_date ORDER BY ts DESC, seq DESC) AS rn FROM arm
  ) WHERE rn = 1
), entry AS (
  SELECT * FROM (
    SELECT a.config_id, a.session_date, a.ts, a.seq, a.ltp,
      row_number() OVER (PARTITION BY a.config_id, a.session_date ORDER BY a.ts, a.seq) AS rn
    FROM arm a JOIN sig s ON s.config_id = a.config_id AND s.session_date = a.session_date
    WHERE s.entry_lots > 0 AND s.d * a.ltp >= s.d * s.trigger_price
  ) WHERE rn = 1
), lv AS (
  SELECT s.*, e.ts AS e0_ts, e.seq AS e0_seq, e.ltp AS e0_ltp, false AS e0_stop,
    e.ltp + s.d * (e.ltp * s.t1_percent / 100) AS rt1, e.ltp + s.d * (e.ltp * s.t2_percent / 100) AS rt2,
    e.ltp + s.d * (e.ltp * s.t3_percent / 100) AS rt3, e.ltp + s.d * (e.ltp * s.t4_percent / 100) AS rt4,
    s.entry_lots AS rem1, s.entry_lots - s.tgt1_lots AS rem2,
    s.entry_lots - s.tgt1_lots - s.tgt2_lots AS rem3, s.entry_lots - s.tgt1_lots - s.tgt2_lots - s.tgt3_lots AS rem4,
    {nulls}
  FROM sig s JOIN entry e ON e.config_id = s.config_id AND e.session_date = s.session_date
){"".join(stages)}
, fin AS (SELECT f.*, lt.last_ltp FROM lv_4 f LEFT JOIN last_tick lt
    ON lt.config_id = f.config_id AND lt.session_date = f.session_date)
, ev AS (
  SELECT config_id, session_date, symbol, direction, 0 AS stage_no, e0_ts AS ts, 'in_position' AS stage,
    e0_ltp AS price, entry_lots AS lots, entry_lots AS remaining_lots FROM fin
  UNION ALL {" UNION ALL ".join(events)}
  UNION ALL
  SELECT config_id, session_date, symbol, direction, 5, stop_ts, 'squared_off_stoptime', last_ltp, {open_lots}, 0
  FROM fin WHERE {open_lots} > 0
    AND NOT coalesce(e1_stop OR e2_stop OR e3_stop OR e4_stop OR e4_ts IS NOT NULL, false)
  UNION ALL
  SELECT s.config_id, s.session_date, s.symbol, s.direction, 0, s.stop_ts, 'expired_stoptime',
    CAST(NULL AS DOUBLE), s.entry_lots, s.entry_lots
  FROM sig s WHERE NOT EXISTS (
    SELECT 1 FROM entry e WHERE e.config_id = s.config_id AND e.session_date = s.session_date)
)
SELECT config_id, session_date,
  CAST(row_number() OVER (PARTITION BY config_id, session_date ORDER BY stage_no) AS INTEGER) AS event_no,
  symbol, ts, stage, direction, price, CAST(lots AS BIGINT) AS lots, CAST(remaining_lots AS BIGINT) AS remaining_lots
FROM ev
"""


TRADE_LEDGER_SQL = _ledger_sql(SIGNAL_SCAN_SQL, SESSION_CALENDAR_SQL, CLEAN_SETTINGS_SQL)

# The same ledger on the once-a-second sampled price path.
SAMPLED_TRADE_LEDGER_SQL = f"""
SELECT config_id, session_date, event_no, ts, stage, price, lots, remaining_lots
FROM ({_ledger_sql(SIGNAL_SCAN_SQL, SESSION_CALENDAR_SQL, CLEAN_SETTINGS_SQL, SAMPLED_PRICES_SQL)})
"""

# Views of the ledger, stated over the SQL ledger above.
PARTIAL_EXITS_SQL = f"""
SELECT config_id, session_date, stage, ts, price, lots, remaining_lots FROM ({TRADE_LEDGER_SQL})
WHERE stage IN ('t1_hit', 't2_hit', 't3_hit')
"""

FINAL_EXITS_SQL = f"""
SELECT config_id, session_date, ts, price, lots FROM ({TRADE_LEDGER_SQL}) WHERE stage = 't4_hit'
"""

SQUARE_OFFS_SQL = f"""
SELECT config_id, session_date, ts, price, lots FROM ({TRADE_LEDGER_SQL}) WHERE stage = 'squared_off_stoptime'
"""

EXPIRED_SIGNALS_SQL = f"""
SELECT l.config_id, l.session_date, l.ts, s.direction, s.trigger_price
FROM ({TRADE_LEDGER_SQL}) l JOIN ({SIGNAL_SCAN_SQL}) s
  ON s.config_id = l.config_id AND s.session_date = l.session_date
WHERE l.stage = 'expired_stoptime'
"""

STAGE_COUNTS_SQL = f"""
WITH s AS ({SIGNAL_SCAN_SQL}), l AS ({TRADE_LEDGER_SQL}), f AS (
  SELECT config_id, session_date, arg_max(stage, event_no) AS final_stage FROM l GROUP BY config_id, session_date
)
SELECT s.session_date, count(*) AS signals, count(*) FILTER (WHERE s.direction = 'BUY') AS buys,
  count(*) FILTER (WHERE f.final_stage = 'expired_stoptime') AS expired,
  count(*) FILTER (WHERE f.final_stage = 'exited_sl1') AS sl1,
  count(*) FILTER (WHERE f.final_stage = 'exited_sl2') AS sl2,
  count(*) FILTER (WHERE f.final_stage = 'exited_sl3') AS sl3,
  count(*) FILTER (WHERE f.final_stage = 'exited_sl4') AS sl4,
  count(*) FILTER (WHERE f.final_stage = 't4_hit') AS t4,
  count(*) FILTER (WHERE f.final_stage = 'squared_off_stoptime') AS squared_off,
  count(*) FILTER (WHERE f.final_stage IN ('in_position', 't1_hit', 't2_hit', 't3_hit')) AS still_open
FROM s LEFT JOIN f ON f.config_id = s.config_id AND f.session_date = s.session_date
GROUP BY s.session_date
"""


def _armed_sql(signal_sql: str, session_sql: str) -> str:
    return f"""
SELECT g.config_id, g.session_date, g.symbol, g.direction, g.trigger_price, t.ts, t.seq, t.ltp,
  row_number() OVER (PARTITION BY g.config_id, g.session_date ORDER BY t.ts, t.seq) AS n
FROM ({signal_sql}) g
JOIN ({session_sql}) s ON s.config_id = g.config_id AND s.session_date = g.session_date
JOIN (SELECT DISTINCT seq, symbol, ltp, ts FROM tick_messages
      WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0) t
  ON t.symbol = g.symbol AND t.ts >= g.signal_ts AND t.ts < s.stop_ts
"""


# Each signal's valid ticks from its signal time up to its session stop,
# numbered by (ts, seq).
ARMED_TICKS_SQL = f"""
SELECT config_id, session_date, n, seq, ts, ltp FROM ({_armed_sql(SIGNAL_SCAN_SQL, SESSION_CALENDAR_SQL)})
"""

# The first armed tick crossing the trigger, when the configuration has lots.
ENTRY_FILLS_SQL = f"""
WITH a AS ({_armed_sql(SIGNAL_SCAN_SQL, SESSION_CALENDAR_SQL)}), cfg AS ({CLEAN_SETTINGS_SQL}), x AS (
  SELECT a.*, c.entry_lots,
    row_number() OVER (PARTITION BY a.config_id, a.session_date ORDER BY a.ts, a.seq) AS k
  FROM a JOIN cfg c ON c.config_id = a.config_id
  WHERE c.entry_lots > 0
    AND (CASE WHEN a.direction = 'BUY' THEN 1 ELSE -1 END) * a.ltp
        >= (CASE WHEN a.direction = 'BUY' THEN 1 ELSE -1 END) * a.trigger_price
)
SELECT config_id, session_date, ts AS entry_ts, seq, ltp AS fill_price, CAST(entry_lots AS BIGINT) AS lots
FROM x WHERE k = 1
"""

# The ladder recomputed from each fill price; the initial stop is kept.
REBASED_LEVELS_SQL = f"""
WITH l AS ({TRADE_LEDGER_SQL}), g AS ({SIGNAL_SCAN_SQL}), cfg AS ({CLEAN_SETTINGS_SQL}), e AS (
  SELECT l.config_id, l.session_date, l.price AS entry_price, g.initial_stop,
    CASE WHEN l.direction = 'BUY' THEN 1 ELSE -1 END AS d, c.*
  FROM l JOIN g ON g.config_id = l.config_id AND g.session_date = l.session_date
  JOIN cfg c ON c.config_id = l.config_id
  WHERE l.stage = 'in_position'
), t AS (
  SELECT config_id, session_date, entry_price, initial_stop, d, sl1_points, sl2_points, sl3_points, sl4_points,
    entry_price + d * (entry_price * t1_percent / 100) AS t1, entry_price + d * (entry_price * t2_percent / 100) AS t2,
    entry_price + d * (entry_price * t3_percent / 100) AS t3, entry_price + d * (entry_price * t4_percent / 100) AS t4
  FROM e
)
SELECT config_id, session_date, entry_price, initial_stop, t1, t2, t3, t4,
  entry_price - d * sl1_points AS sl1, t1 - d * sl2_points AS sl2, t2 - d * sl3_points AS sl3, t3 - d * sl4_points AS sl4
FROM t
"""

# One market-order request per entry and exit of the SQL ledger; the
# intent id is the SHA-256 of "config_id|session_date|event_no".
ORDER_INTENTS_SQL = f"""
WITH l AS ({TRADE_LEDGER_SQL}), cfg AS ({CLEAN_SETTINGS_SQL})
SELECT sha256(concat_ws('|', l.config_id, CAST(l.session_date AS VARCHAR), CAST(l.event_no AS VARCHAR))) AS intent_id,
  l.config_id, l.session_date, l.event_no, l.symbol, l.lots AS qty, 2 AS order_type,
  CASE WHEN l.stage = 'in_position' THEN 1 ELSE -1 END * CASE WHEN l.direction = 'BUY' THEN 1 ELSE -1 END AS side,
  CASE WHEN c.product_type = 'positional' THEN 'MARGIN' ELSE 'INTRADAY' END AS product_type,
  0.0 AS limit_price, 'DAY' AS validity
FROM l LEFT JOIN cfg c ON c.config_id = l.config_id
WHERE l.lots > 0 AND l.stage <> 'expired_stoptime'
"""
