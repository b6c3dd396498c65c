"""The legacy long-only rules: opening-bar signals, a fixed first target, stops
measured below each target, square-off only for intraday products, and
positional trades that carry across days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.levels import ROOT_FACTOR
from barflow.functions.time import add_minutes
from barflow.operators.ledger import KEY
from barflow.operators.sessions import overnight
from barflow.sources.state import LADDER

# Fixed first-target percentage of the legacy ladder.
LEGACY_T1_PERCENT = 13.06


def opening_bars(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """The bar that opens each session: the one starting one timeframe before
    the start, else the earliest later bar on the session date.

    Sessions carry start_minute; those without a start have no opening bar.
    An equi-join on the series and the bar's date (the session date, or the
    date one timeframe before the start) bounds the pairing.
    """
    s = sessions.where(F.col("start_minute").isNotNull()).withColumn(
        "_open_ts", add_minutes("start_ts", -F.col("timeframe"))
    )
    s = s.withColumn("_bar_date", F.explode(F.array_distinct(F.array(F.col("session_date"), F.to_date("_open_ts")))))
    b = bars.select("symbol", "timeframe", "bar_ts", "open", "high", "low", "close", F.to_date("bar_ts").alias("_bar_date"))
    j = s.join(b, ["symbol", "timeframe", "_bar_date"]).where(
        (F.col("bar_ts") == F.col("_open_ts"))
        | ((F.col("bar_ts") > F.col("_open_ts")) & (F.col("_bar_date") == F.col("session_date")))
    )
    return j.groupBy(*KEY).agg(
        F.min_by(F.struct("bar_ts", "open", "high", "low", "close"), "bar_ts").alias("b")
    ).select(*KEY, "b.bar_ts", "b.open", "b.high", "b.low", "b.close")


def opening_signals(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """A green opening bar is the signal; otherwise the first later bar of the
    session date, complete before the stop, with the BUY reversal pattern.
    Fires at max(bar end, first check)."""
    series = ["symbol", "timeframe"]
    w = Window.partitionBy(*series).orderBy("bar_ts")
    patterned = bars.select(*series, "bar_ts", "open", "high", "low", "close").withColumn(
        "prev_high", F.lag("high").over(w)
    ).withColumn("prev_low", F.lag("low").over(w))
    buy = (F.col("close") > F.col("open")) & (F.col("high") < F.col("prev_high")) & (F.col("low") < F.col("prev_low"))
    opening = opening_bars(bars, sessions)
    sess = sessions.select(*KEY, "symbol", "timeframe", "stop_ts", "first_check_ts")
    ob = opening.join(sess, KEY)
    green = ob.where(F.col("close") > F.col("open")).select(
        *KEY, "bar_ts", "timeframe", "first_check_ts", F.lit(True).alias("is_opening_bar"),
        F.col("high").alias("sig_high"), F.col("low").alias("sig_low"),
    )
    later_candidates = patterned.where(buy).withColumn("_bar_date", F.to_date("bar_ts"))
    not_green = ob.where(~(F.col("close") > F.col("open"))).select(
        *KEY, "symbol", "timeframe", "stop_ts", "first_check_ts", F.col("bar_ts").alias("_open_bar"),
        F.col("session_date").alias("_bar_date"),
    )
    later = not_green.join(later_candidates, series + ["_bar_date"]).where(
        (F.col("bar_ts") > F.col("_open_bar")) & (add_minutes("bar_ts", F.col("timeframe")) < F.col("stop_ts"))
    ).groupBy(*KEY).agg(
        F.min_by(F.struct("bar_ts", "timeframe", "first_check_ts", "high", "low"), "bar_ts").alias("b")
    ).select(
        *KEY, "b.bar_ts", "b.timeframe", "b.first_check_ts", F.lit(False).alias("is_opening_bar"),
        F.col("b.high").alias("sig_high"), F.col("b.low").alias("sig_low"),
    )
    both = green.unionByName(later)
    return both.select(
        *KEY, "bar_ts",
        F.greatest(add_minutes("bar_ts", F.col("timeframe")), F.col("first_check_ts")).alias("signal_ts"),
        "is_opening_bar", "sig_high", "sig_low",
    )


def legacy_trigger(high: Column) -> Column:
    return high + F.sqrt(high) * F.lit(ROOT_FACTOR)


def legacy_stop(low: Column) -> Column:
    return low - F.sqrt(low) * F.lit(ROOT_FACTOR)


def legacy_targets(ep: Column, prefix: str = "") -> dict[str, Column]:
    out = {f"{prefix}t1": ep + ep * F.lit(LEGACY_T1_PERCENT / 100)}
    for k in range(2, 5):
        out[f"{prefix}t{k}"] = ep + ep * F.col(f"t{k}_percent") / F.lit(100)
    return out


def legacy_signals(opening: DataFrame, sessions: DataFrame, settings: DataFrame) -> DataFrame:
    """Opening signals in the ledger's signal shape: BUY, legacy trigger and stop."""
    cols = (
        ["config_id", "market", "product_type", "entry_lots"]
        + [f"tgt{k}_lots" for k in range(1, 5)]
        + [f"t{k}_percent" for k in range(1, 5)]
        + [f"sl{k}_points" for k in range(1, 5)]
    )
    j = opening.join(sessions.select(*KEY, "symbol", "stop_ts"), KEY).join(settings.select(*cols), "config_id")
    return j.withColumn("direction", F.lit("BUY")).withColumn(
        "trigger_price", legacy_trigger(F.col("sig_high"))
    ).withColumn("initial_stop", legacy_stop(F.col("sig_low")))


def legacy_levels(signals: DataFrame, fills: DataFrame) -> DataFrame:
    """The legacy ladder from the fill price when filled, else the trigger:
    T1 fixed at 13.06%, T2..T4 by percentage, SLk = Tk - points_k."""
    j = signals.join(fills.select(*KEY, "fill_price"), KEY, "left")
    ep = F.coalesce(F.col("fill_price"), F.col("trigger_price"))
    out = j.withColumn("ep", ep).withColumns(legacy_targets(F.col("ep")))
    out = out.withColumns({f"sl{k}": F.col(f"t{k}") - F.col(f"sl{k}_points") for k in range(1, 5)})
    return out.select(
        *KEY, "trigger_price", "initial_stop", "ep", "t1", "t2", "t3", "t4", "sl1", "sl2", "sl3", "sl4"
    )


#: What is saved of a position at the end of a session.
STATE_COLUMNS = ["position_state", "entry_taken", "exited_today", "entry_price", "remaining_lots", "initial_sl", *LADDER]


class LegacyRules:
    """Long only. Stops: the initial stop, then T1 - points_1, T2 - points_2,
    T3 - points_3 (each stop sits below the target just reached). Square-off
    only for intraday products; unfilled signals simply lapse."""

    stop_labels = ["exited_sl", "exited_sl1", "exited_sl2", "exited_sl3"]
    emits_expiry = False

    def direction(self) -> Column:
        return F.lit(1)

    def targets(self, price: Column) -> dict[str, Column]:
        return legacy_targets(price, prefix="r")

    def stops(self) -> list[Column]:
        return [
            F.col("initial_stop"),
            F.col("rt1") - F.col("sl1_points"),
            F.col("rt2") - F.col("sl2_points"),
            F.col("rt3") - F.col("sl3_points"),
        ]

    def squares_off(self) -> Column:
        return F.col("product_type") != "positional"

    def exit_until(self) -> Column:
        """End of the window in which an open position is watched."""
        return F.col("stop_ts")


def day_rollover(restored: DataFrame, settings: DataFrame, today) -> DataFrame:
    """Which restored positions carry into ``today``.

    Latest files only; per key the row of the latest saved date. A row saved
    today is kept as is. Otherwise it carries only when entered, not exited,
    with lots left, and its settings row (by row index) is positional.
    """
    t = F.lit(today).cast("date")
    undated = F.lit("0001-01-01").cast("date")
    latest = restored.where("latest").groupBy("key").agg(
        F.max_by(
            F.struct("config_row", "saved_date", "position_state", "entry_price", "remaining_lots", "entry_taken", "exited_today"),
            F.coalesce("saved_date", undated),
        ).alias("r")
    ).select("key", "r.*")
    cfg = settings.select(F.col("row_index").alias("config_row"), "product_type")
    j = latest.join(cfg, "config_row", "left")
    carry = (
        F.coalesce(F.col("entry_taken"), F.lit(False))
        & (F.col("exited_today") == F.lit(False))
        & (F.coalesce(F.col("remaining_lots"), F.lit(0)) > 0)
        & (F.col("product_type") == "positional")
    )
    kept = j.where((F.col("saved_date") == t) | carry)
    return kept.select("key", "config_row", "saved_date", "position_state", "entry_price", "remaining_lots")


def open_positions(restored: DataFrame, settings: DataFrame, first_day) -> DataFrame:
    """Saved positional trades that are still open, ready for the ledger to resume on ``first_day``.

    Each settings line counts with its latest saved state (by saved date, then
    time saved, then file); states saved on or after ``first_day`` are ignored.
    A trade keeps the price levels saved with it, whatever the settings say now;
    levels that are missing are worked out from its entry price. What an
    overnight session saw in the morning of ``first_day`` doesn't count again.
    """
    day = F.lit(first_day).cast("date")
    state = F.struct("saved_date", "position_state", "entry_taken", "exited_today", "entry_price", "remaining_lots", "initial_sl", *LADDER)
    latest = restored.where(F.col("saved_date") < day).groupBy(F.col("config_row").alias("row_index")).agg(
        F.max_by(state, F.struct("saved_date", "saved_at", "file_id", "key")).alias("s")
    )
    done = F.array_position(F.lit(["in_position", "t1_hit", "t2_hit", "t3_hit"]), F.col("s.position_state")) - 1
    found = latest.where("s.entry_taken AND NOT s.exited_today AND s.remaining_lots > 0 AND s.entry_price IS NOT NULL")
    found = found.withColumn("done", done).where("done >= 0").join(settings.where("product_type = 'positional'"), "row_index")
    midnight = day.cast("timestamp_ntz")
    seen = overnight() & (F.col("s.saved_date") == F.date_sub(day, 1))
    start = F.when(seen, add_minutes(midnight, F.col("stop_minute")) + F.expr("INTERVAL 1 MICROSECOND")).otherwise(midnight)
    found = found.withColumns({
        "session_date": F.when(overnight() & ~seen, F.date_sub(day, 1)).otherwise(day), "direction": F.lit("BUY"), "signal_ts": start, "stop_ts": start, "saved_stage": F.col("s.position_state"),
        "initial_stop": F.col("s.initial_sl"), "entry_price": F.col("s.entry_price"), "remaining_lots": F.col("s.remaining_lots"),
    })
    targets = legacy_targets(F.col("entry_price"))
    found = found.withColumns({t: F.coalesce(F.col(f"s.{t}"), level) for t, level in targets.items()})
    stops = {f"sl{k}": F.coalesce(F.col(f"s.sl{k}"), F.col(f"t{k}") - F.col(f"sl{k}_points")) for k in range(1, 5)}
    return found.withColumns(stops).drop("s")


def session_states(trades: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The state of each configuration at the end of every session that began
    with an open position or took a signal.

    ``trades``: KEY, product_type, entry_lots, initial_stop, the price levels and
    ``saved_stage`` (null unless restored). ``events``: the trades' events with
    ``day``, the session each fell in. ``sessions``: KEY of all sessions. A
    state holds until the next one of its configuration: one sort per
    configuration, whose rows grow with the calendar.
    """
    of_day = events.groupBy(*KEY, "day").agg(F.max_by(F.struct("stage", "remaining_lots"), "event_no").alias("e"))
    fills = events.groupBy(*KEY).agg(F.min_by("price", "event_no").alias("entry_price"))
    filled = F.col("e").isNotNull()
    lots = F.coalesce("e.remaining_lots", "entry_lots")
    stage = F.when(~filled, "waiting_entry").when(F.col("e.stage") == "carried", F.col("saved_stage")).otherwise(F.col("e.stage"))
    known = trades.select(*KEY, "product_type", "entry_lots", "initial_stop", *LADDER, "saved_stage").join(fills, KEY, "left").join(of_day, KEY, "left").withColumns({
        "day": F.coalesce("day", "session_date"), "position_state": stage, "entry_taken": filled,
        "exited_today": filled & (lots == 0), "remaining_lots": lots.cast("long"), "initial_sl": F.col("initial_stop"),
    })
    state = F.struct("day", "product_type", *STATE_COLUMNS)
    changes = known.groupBy("config_id", F.col("day").alias("session_date")).agg(F.max_by(state, "session_date").alias("s"))
    so_far = Window.partitionBy("config_id").orderBy("session_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = sessions.select(*KEY, F.lit(True).alias("held")).join(changes, KEY, "full")
    line = line.withColumn("s", F.last("s", ignorenulls=True).over(so_far)).where("held AND s IS NOT NULL")
    # A later session begins with the position only if it is one that carries and has lots left.
    carries = F.col("s.entry_taken") & ~F.col("s.exited_today") & (F.col("s.product_type") == "positional")
    return line.where((F.col("s.day") == F.col("session_date")) | carries).select(*KEY, *[f"s.{c}" for c in STATE_COLUMNS])
