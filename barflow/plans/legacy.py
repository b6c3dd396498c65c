"""Legacy long-only jobs: opening-bar signals, the legacy ladder and ledger,
positional trades carried across days, state restore and day rollover."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import ledger
from barflow.operators import legacy as ops
from barflow.operators.sessions import session_day
from barflow.plans import tables
from barflow.plans.ingest import CLEAN_SETTINGS_SQL, state_restore
from barflow.plans.signals import CONFIG_SERIES_BARS_SQL
from barflow.plans.ticks import SESSION_CALENDAR_SQL
from barflow.plans.trades import signal_day_path
from barflow.session import materialize, materialize_large, scratch_table_path
from barflow.sources.settings import signal_configs
from barflow.sources.state import LADDER, read_state_files, restore_positions, state_files
from barflow.sources.ticks import valid_ticks

KEY = ledger.KEY
FAR_FUTURE = "9999-12-31 00:00:00"


def _sessions_with_start(spark, root):
    cfg = tables.settings(spark, root).select("config_id", "start_minute")
    return tables.sessions(spark, root).join(cfg, "config_id")


def opening_bar(spark: SparkSession, root: str) -> DataFrame:
    """The bar that opens each session under the legacy rules."""
    return ops.opening_bars(tables.config_bars(spark, root), _sessions_with_start(spark, root))


def opening_signals(spark: SparkSession, root: str) -> DataFrame:
    """Legacy BUY signal per session: green opening bar, else the first later
    bar with the buy reversal pattern."""
    return ops.opening_signals(tables.config_bars(spark, root), _sessions_with_start(spark, root))


def legacy_signal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Legacy signals in the ledger's shape. Bars and sessions are stored, as several
    branches of the search read them and each would read the whole feed again."""
    sessions = materialize(_sessions_with_start(spark, root))
    opening = ops.opening_signals(materialize_large(tables.config_bars(spark, root)), sessions)
    return ops.legacy_signals(opening, sessions, signal_configs(tables.settings(spark, root)))


def legacy_levels(spark: SparkSession, root: str) -> DataFrame:
    """Legacy ladder per opening signal, from the fill price when the trigger
    was crossed, else from the trigger."""
    sig = materialize(legacy_signal_rows(spark, root))
    path = signal_day_path(tables.messages(spark, root), sig)
    start = sig.select(*KEY, "symbol", "trigger_price", F.col("signal_ts").alias("from_ts"), "stop_ts")
    found = path.first_and_last(start, F.col("ltp") >= F.col("trigger_price"))
    fills = found.select(*KEY, F.col("entry.ltp").alias("fill_price"))
    return ops.legacy_levels(sig, fills)


def legacy_trade_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Long-only ledger on the legacy ladder within each session; intraday
    products are squared off at the stop, unfilled signals lapse."""
    signals = materialize(legacy_signal_rows(spark, root))
    ev = ledger.trade_events(signal_day_path(tables.messages(spark, root), signals), signals, ops.LegacyRules())
    return ev.select(*ledger.EVENT_COLUMNS)


class PositionalRules(ops.LegacyRules):
    """Legacy rules where positional products stay open across sessions."""

    def exit_until(self) -> Column:
        return F.when(
            F.col("product_type") == "positional", F.lit(FAR_FUTURE).cast("timestamp_ntz")
        ).otherwise(F.col("stop_ts"))


def taken_signals(summary: DataFrame, blocked: DataFrame) -> DataFrame:
    """Walk each configuration's signals in date order and keep the ones taken.

    ``summary``: one row per signal (config_id, session_date, block_date), where
    block_date is the last date its trade occupies. ``blocked``: config_id,
    blocked_until for configurations held by a carried position. A signal is
    taken when its date is after the block date of the last taken one. Each
    group is one configuration's signals (at most one per session date), so
    the group grows with the calendar, never with the tick volume.
    """
    schema = "config_id string, session_date date"
    rows = summary.join(blocked, "config_id", "left")

    def walk(pdf):
        import pandas as pd

        pdf = pdf.sort_values("session_date").reset_index(drop=True)
        until = pdf["blocked_until"].iloc[0]
        keep = []
        for day, block in zip(pdf["session_date"], pdf["block_date"]):
            taken = until is None or pd.isna(until) or day > until
            keep.append(taken)
            if taken:
                until = block
        return pdf.loc[keep, ["config_id", "session_date"]]

    return rows.groupBy("config_id").applyInPandas(walk, schema)


class SessionBoundRules(ops.LegacyRules):
    """Legacy rules watched only up to the session stop, with no square-off for
    positional products: the first, bounded pass of the positional ledger."""


class SavedLadderRules(PositionalRules):
    """Positional rules for restored trades, whose price levels were saved with them."""

    def targets(self, price: Column) -> dict[str, Column]:
        return {f"rt{k}": F.col(f"t{k}") for k in range(1, 5)}

    def stops(self) -> list[Column]:
        return [F.col("initial_stop"), F.col("sl1"), F.col("sl2"), F.col("sl3")]


def config_path(spark: SparkSession, root: str, after: dt.date | None = None) -> ledger.ConfigPath:
    """The feed's valid ticks, or those later than the date ``after``, stored
    once, in slots of time, for all stages of positional trades."""
    ticks = valid_ticks(tables.messages(spark, root)).select("symbol", "ts", "seq", "ltp")
    if after is not None:
        ticks = ticks.where(F.to_date("ts") > F.lit(after))
    return ledger.ConfigPath(ticks, materialize(tables.settings(spark, root)))


def with_session_day(events: DataFrame, path: ledger.ConfigPath) -> DataFrame:
    """``events`` with ``day``, the date of the session in which each took place."""
    day = F.when(F.col("stage") == "squared_off_stoptime", F.col("session_date")).otherwise(F.greatest(session_day(), "session_date"))
    return events.join(path.hours, "config_id").select(*ledger.EVENT_COLUMNS, day.alias("day"))


def positional_ledger(
    spark: SparkSession, path: ledger.ConfigPath, signals: DataFrame, blocked: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Follow legacy signals where a positional trade carries across days.

    A configuration holds at most one trade at a time: an open trade blocks
    new signals and an exit blocks the rest of its day. A trade's course
    depends only on its own signal and the ticks after it, so the ledger runs
    for every signal at once; then a walk over one summary row per signal
    picks the trades that are actually taken.

    The ledger runs in two passes so that the cost of carrying stays with the
    trades that carry: first every signal within its own session; then, only
    for positions still open at the session stop, again with no end, over the
    configuration's in-session ticks of the following days. ``blocked``
    (config_id, blocked_until DATE) holds configurations that may not signal
    up to and including that date. Returns the events, with their session days,
    and the keys of the signals taken, filled or not.
    """
    pending = materialize(signals)
    first = materialize(ledger.trade_events(path, pending, SessionBoundRules()))
    last = first.groupBy(*KEY).agg(F.max_by(F.struct("stage", "remaining_lots"), "event_no").alias("e"))
    still_open = last.where(
        ~F.col("e.stage").isin(*ledger.TERMINAL_STAGES) & (F.col("e.remaining_lots") > 0)
    ).select(*KEY)
    carried = pending.join(still_open, KEY, "left_semi").where(F.col("product_type") == "positional")
    rest = materialize(ledger.trade_events(path, carried, PositionalRules()))
    events = with_session_day(first.join(carried.select(*KEY), KEY, "left_anti").unionByName(rest), path)
    ends = events.groupBy(*KEY).agg(F.max_by(F.struct("day", "stage", "remaining_lots"), "event_no").alias("e"))
    done = F.col("e.stage").isin(*ledger.TERMINAL_STAGES) | (F.col("e.remaining_lots") == 0)
    block_date = (
        F.when(F.col("e").isNull(), F.col("session_date"))
        .when(done, F.col("e.day"))
        .when(F.col("product_type") != "positional", F.col("session_date"))
        .otherwise(F.lit("9999-12-31").cast("date"))
    )
    summary = pending.select(*KEY, "product_type").join(ends, KEY, "left").select(
        *KEY, block_date.alias("block_date")
    )
    if blocked is None:
        blocked = spark.createDataFrame([], "config_id string, blocked_until date")
    taken = materialize(taken_signals(summary, blocked))
    return events.join(taken, KEY, "left_semi"), taken


def follow_positions(path: ledger.ConfigPath, carried: DataFrame) -> DataFrame:
    """Events of trades restored from saved state: a row 'carried' (event 0), then what follows in session."""
    later = ledger.resumed_events(path, carried, SavedLadderRules()).select(*ledger.EVENT_COLUMNS)
    lots = F.col("remaining_lots")
    start = carried.select(
        *KEY, F.lit(0).alias("event_no"), "symbol", F.col("signal_ts").alias("ts"), F.lit("carried").alias("stage"),
        "direction", F.col("entry_price").alias("price"), lots.alias("lots"), lots.alias("remaining_lots"),
    )
    return with_session_day(start.unionByName(later), path)


def blocked_by(events: DataFrame) -> DataFrame:
    """Until when restored trades keep their configuration from new signals: the day of their exit, or for good."""
    last = events.groupBy("config_id").agg(F.max_by(F.struct("day", "remaining_lots"), "event_no").alias("e"))
    until = F.when(F.col("e.remaining_lots") == 0, F.col("e.day")).otherwise(F.lit("9999-12-31").cast("date"))
    return last.select("config_id", until.alias("blocked_until"))


@dataclass
class PositionalRun:
    """What a run followed: restored trades, keys of the signals taken, and the events of both."""

    carried: DataFrame
    taken: DataFrame
    events: DataFrame


def positional_run(
    spark: SparkSession, root: str, signals: DataFrame, saved: DataFrame, after: dt.date | None = None
) -> PositionalRun:
    """Follow open trades of the ``saved`` state and new ``signals`` from the feed's first day on, or from the day after ``after``."""
    path = config_path(spark, root, after)
    first_day = after + dt.timedelta(days=1) if after else path.slots.extremes.agg(F.min("_d")).first()[0] or dt.date(1970, 1, 1)
    carried = materialize(ops.open_positions(saved, tables.settings(spark, root), first_day))
    resumed = materialize(follow_positions(path, carried))
    events, taken = positional_ledger(spark, path, signals, blocked_by(resumed))
    return PositionalRun(carried, taken, materialize(resumed.unionByName(events)))


def state_before_feed(spark: SparkSession, root: str) -> DataFrame:
    return restore_positions(read_state_files(spark, tables.table_path(root, "prior_state_files")))


def positional_trades(spark: SparkSession, root: str) -> DataFrame:
    """Legacy trades of positional configurations carried across days, those
    open in the state saved before the feed included."""
    signals = legacy_signal_rows(spark, root).where("product_type = 'positional'")
    return positional_run(spark, root, signals, state_before_feed(spark, root)).events.select(*ledger.EVENT_COLUMNS)


def day_rollover(spark: SparkSession, root: str, today=None) -> DataFrame:
    """Restored positions that carry into ``today`` (default: the day after the
    latest saved date)."""
    restored = state_restore(spark, root)
    if today is None:
        last = restored.agg(F.max("saved_date").alias("d")).first()["d"]
        today = (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    return ops.day_rollover(restored, tables.settings(spark, root), today)


def legacy_positional_run(spark: SparkSession, root: str, out_root: str | None = None, after: dt.date | None = None) -> DataFrame:
    """The legacy long-only run over all sessions: restores open positions,
    takes opening signals, follows trades across days, and saves the state of
    every session's end with its price levels. Returns these states.

    Under ``out_root`` it writes the trade events and one state file per
    configuration and session. With ``after``, it starts again from the state
    files written there up to that date, and replaces what came later.
    """
    out = out_root or scratch_table_path(spark, "legacy-run")
    later = F.lit(True) if after is None else F.col("session_date") > F.lit(after)
    saved = state_before_feed(spark, root)
    if after is not None:
        own = restore_positions(read_state_files(spark, f"{out}/state")).where(F.col("saved_date") <= F.lit(after))
        saved = materialize(saved.unionByName(own))
    signals = materialize(legacy_signal_rows(spark, root).where(later))
    run = positional_run(spark, root, signals, saved, after)

    fills = run.events.where("stage = 'in_position'").select(*KEY, F.col("price").alias("fill_price"))
    levels = ops.legacy_levels(signals, fills).join(run.taken, KEY, "left_semi").drop("initial_stop")
    kept = [*KEY, "product_type", "entry_lots", "initial_stop"]
    trades = signals.select(*kept).join(levels.select(*KEY, *LADDER), KEY)
    trades = trades.unionByName(run.carried.select(*kept, *LADDER, "saved_stage"), allowMissingColumns=True)
    states = materialize(ops.session_states(trades, run.events, tables.sessions(spark, root).where(later)))

    write_by_date(run.events.select(*ledger.EVENT_COLUMNS), "session_date", f"{out}/trade_events")
    lines = tables.settings(spark, root).select("config_id", "row_index", "symbol", "product_type")
    positions = states.join(lines, "config_id").withColumns({
        "file_id": F.unix_date("session_date").cast("long") * 2**32 + F.col("row_index"),
        "key": F.concat_ws("_", "symbol", "row_index"), "saved_date": F.col("session_date"), "signal_detected": F.lit(True),
    })
    saved_at = F.timestamp_add("DAY", F.lit(1), F.col("saved_date").cast("timestamp_ntz"))
    write_by_date(state_files(positions, saved_at, "session_date"), "session_date", f"{out}/state")
    return states


def write_by_date(rows: DataFrame, date: str, path: str) -> None:
    """Write ``rows`` in one partition per date, replacing only dates that they hold."""
    rows.hint("rebalance", date).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path)


# Reference SQL (DuckDB) for the legacy opening rules.
OPENING_BAR_SQL = f"""
WITH cfg AS ({CLEAN_SETTINGS_SQL}), s AS (
  SELECT s.*, s.start_ts - to_minutes(s.timeframe) AS open_ts
  FROM ({SESSION_CALENDAR_SQL}) s JOIN cfg c ON c.config_id = s.config_id WHERE c.start_minute IS NOT NULL
), c AS (
  SELECT s.config_id, s.session_date, b.bar_ts, b.open, b.high, b.low, b.close,
    row_number() OVER (PARTITION BY s.config_id, s.session_date ORDER BY b.bar_ts) AS rn
  FROM s JOIN ({CONFIG_SERIES_BARS_SQL}) b ON b.symbol = s.symbol AND b.timeframe = s.timeframe
  WHERE b.bar_ts = s.open_ts OR (b.bar_ts > s.open_ts AND CAST(b.bar_ts AS DATE) = s.session_date)
)
SELECT config_id, session_date, bar_ts, open, high, low, close FROM c WHERE rn = 1
"""

OPENING_SIGNALS_SQL = f"""
WITH ob AS ({OPENING_BAR_SQL}), s AS ({SESSION_CALENDAR_SQL}), b AS (
  SELECT *, lag(high) OVER w AS ph, lag(low) OVER w AS pl
  FROM ({CONFIG_SERIES_BARS_SQL}) WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY bar_ts)
), o AS (
  SELECT ob.*, s.symbol, s.timeframe, s.stop_ts, s.first_check_ts
  FROM ob JOIN s ON s.config_id = ob.config_id AND s.session_date = ob.session_date
), green AS (
  SELECT config_id, session_date, bar_ts, timeframe, first_check_ts, true AS is_opening_bar, high, low
  FROM o WHERE close > open
), later AS (
  SELECT * FROM (
    SELECT o.config_id, o.session_date, b.bar_ts, o.timeframe, o.first_check_ts, false AS is_opening_bar,
      b.high, b.low, row_number() OVER (PARTITION BY o.config_id, o.session_date ORDER BY b.bar_ts) AS rn
    FROM o JOIN b ON b.symbol = o.symbol AND b.timeframe = o.timeframe
    WHERE NOT (o.close > o.open) AND b.bar_ts > o.bar_ts AND CAST(b.bar_ts AS DATE) = o.session_date
      AND b.bar_ts + to_minutes(o.timeframe) < o.stop_ts
      AND b.close > b.open AND b.high < b.ph AND b.low < b.pl
  ) WHERE rn = 1
), sig AS (
  SELECT config_id, session_date, bar_ts, timeframe, first_check_ts, is_opening_bar, high, low FROM green
  UNION ALL
  SELECT config_id, session_date, bar_ts, timeframe, first_check_ts, is_opening_bar, high, low FROM later
)
SELECT config_id, session_date, bar_ts, greatest(bar_ts + to_minutes(timeframe), first_check_ts) AS signal_ts,
  is_opening_bar, high AS sig_high, low AS sig_low
FROM sig
"""

LEGACY_LEVELS_SQL = f"""
WITH g AS ({OPENING_SIGNALS_SQL}), s AS ({SESSION_CALENDAR_SQL}), cfg AS ({CLEAN_SETTINGS_SQL}), x AS (
  SELECT g.config_id, g.session_date, s.symbol, s.stop_ts, g.signal_ts, c.t2_percent, c.t3_percent, c.t4_percent,
    c.sl1_points, c.sl2_points, c.sl3_points, c.sl4_points,
    g.sig_high + sqrt(g.sig_high) * 0.2611 AS trigger_price, g.sig_low - sqrt(g.sig_low) * 0.2611 AS initial_stop
  FROM g JOIN s ON s.config_id = g.config_id AND s.session_date = g.session_date
  JOIN cfg c ON c.config_id = g.config_id
), f AS (
  SELECT * FROM (
    SELECT x.config_id, x.session_date, t.ltp,
      row_number() OVER (PARTITION BY x.config_id, x.session_date ORDER BY t.ts, t.seq) AS rn
    FROM x JOIN (SELECT DISTINCT seq, symbol, ltp, ts FROM tick_messages
                 WHERE symbol IS NOT NULL AND ltp IS NOT NULL AND ltp > 0) t
      ON t.symbol = x.symbol AND t.ts >= x.signal_ts AND t.ts < x.stop_ts AND t.ltp >= x.trigger_price
  ) WHERE rn = 1
), e AS (
  SELECT x.*, coalesce(f.ltp, x.trigger_price) AS ep
  FROM x LEFT JOIN f ON f.config_id = x.config_id AND f.session_date = x.session_date
), t AS (
  SELECT *, ep + ep * 0.1306 AS t1, ep + ep * t2_percent / 100 AS t2, ep + ep * t3_percent / 100 AS t3,
    ep + ep * t4_percent / 100 AS t4
  FROM e
)
SELECT config_id, session_date, trigger_price, initial_stop, ep, t1, t2, t3, t4,
  t1 - sl1_points AS sl1, t2 - sl2_points AS sl2, t3 - sl3_points AS sl3, t4 - sl4_points AS sl4
FROM t
"""
