"""The trade ledger: every signal followed through its price path.

Stages, with d = +1 for BUY and -1 for SELL, and each price causing at most
one transition:

=============  ==========================  ===============================
stage          active stop (exit all)      advance
=============  ==========================  ===============================
waiting_entry  none                        d*ltp >= d*trigger, if lots > 0
in_position    initial stop: exited_sl1    T1: close tgt1_lots -> t1_hit
t1_hit         T1 - d*sl2: exited_sl2      T2: close tgt2_lots -> t2_hit
t2_hit         T2 - d*sl3: exited_sl3      T3: close tgt3_lots -> t3_hit
t3_hit         T3 - d*sl4: exited_sl4      T4: close the rest  -> t4_hit
=============  ==========================  ===============================

A stop is tested before the target, both inclusively. A target step fires only
when 0 < lots <= remaining; a position left with no lots takes no further
events. Targets are rebased on the fill price. At the session stop an open
position is squared off at the last price seen and an unfilled signal expires.

Each stage's event is the *first* price after the previous event that meets
the stage's condition. That is a keyed minimum, so the ledger is built as five
rounds of (join prices to per-signal state, filter, min per signal). Minimums
aggregate partially on the map side, so a signal on a very busy instrument is
reduced inside every input task instead of being gathered into one task, and
redelivered copies of a tick cannot change a minimum. The per-signal state
(one row per signal) is checkpointed between rounds.

The price path is pluggable: :class:`TickPath` evaluates every tick once in
(ts, seq) order; :class:`SampledPath` evaluates a price sampled once per step,
where one price can hold over many steps. The rules are pluggable too
(:class:`CurrentRules`, and the long-only legacy ladder in ``legacy``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.levels import direction_sign, ladder_columns
from barflow.functions.time import add_seconds
from barflow.operators.sessions import session_spans, time_of_day
from barflow.session import materialize, materialize_buckets

KEY = ["config_id", "session_date"]
EVENT_COLUMNS = [
    "config_id", "session_date", "event_no", "symbol", "ts", "stage", "direction", "price", "lots", "remaining_lots",
]
EXIT_STAGES = ["exited_sl1", "exited_sl2", "exited_sl3", "exited_sl4"]
TARGET_STAGES = ["t1_hit", "t2_hit", "t3_hit", "t4_hit"]
TERMINAL_STAGES = EXIT_STAGES + ["exited_sl", "t4_hit", "squared_off_stoptime", "expired_stoptime"]

SIGNAL_STATE_COLUMNS = (
    KEY
    + ["symbol", "direction", "signal_ts", "stop_ts", "trigger_price", "initial_stop", "entry_lots", "product_type"]
    + [f"tgt{k}_lots" for k in range(1, 5)]
    + [f"t{k}_percent" for k in range(1, 5)]
    + [f"sl{k}_points" for k in range(1, 5)]
)


def window_days(from_ts: str, to_ts: str) -> Column:
    """Dates touched by [from_ts, to_ts): one, or two for an overnight window."""
    return F.explode(F.sequence(F.to_date(from_ts), F.to_date(F.col(to_ts) - F.expr("INTERVAL 1 MICROSECOND"))))


def first_and_last(armed: DataFrame, crossed: Column) -> DataFrame:
    """Per key: the first tick meeting ``crossed``, and the last tick."""
    point = F.struct("ts", "seq", "ltp")
    return armed.groupBy(*KEY).agg(F.min(F.when(crossed, point)).alias("entry"), F.max(point).alias("last"))


def first_after(armed: DataFrame, is_stop: Column, is_target: Column, name: str) -> DataFrame:
    """Per key: the first tick after (from_ts, from_seq) meeting the stop or target condition."""
    after = (F.col("ts") > F.col("from_ts")) | ((F.col("ts") == F.col("from_ts")) & (F.col("seq") > F.col("from_seq")))
    hit = F.struct("ts", "seq", "ltp", is_stop.alias("is_stop"))
    # Only crossing prices reach the aggregate; a signal with none has no
    # row, which callers treat like no hit.
    return armed.where(after & (is_stop | is_target)).groupBy(*KEY).agg(F.min(hit).alias(name))


class PriceSlots:
    """Prices in slots of time, for finding when a level is first reached.

    A busy instrument has many prices and many signals, so the two never meet as
    a whole. Each of its days is cut into slots, with the square root of the
    day's prices as their number and size. The lowest and highest price of a slot
    tell whether a level is reached there. So a signal meets its day's slots,
    and then the prices of three of them at most.

    ``prices``: symbol, ts, ltp and what else a path needs. ``days`` (symbol, _d)
    limits them to some dates.
    """

    def __init__(self, prices: DataFrame, days: DataFrame | None = None):
        prices = prices.withColumn("_d", F.to_date("ts"))
        sizes = prices.groupBy("symbol", "_d").agg(F.ceil(4 * F.sqrt(F.count("*"))).alias("_slots"))
        sizes = materialize(sizes if days is None else sizes.join(days, ["symbol", "_d"], "left_semi"))
        # Numbered in order of time, over all days.
        slot = F.unix_date("_d").cast("long") * 2**32 + F.floor(time_of_day() * F.col("_slots") / 86_400_000_000)
        dealt = prices.join(sizes, ["symbol", "_d"]).withColumn("_slot", slot).drop("_slots", "_d")
        self.prices = materialize_buckets(dealt, "symbol", "_slot")
        # Not-a-number counts as the highest price, so the highest real one is kept beside it.
        levels = F.array_distinct(F.array(F.min("ltp"), F.max("ltp"), F.max(F.nanvl("ltp", F.lit(None)))))
        extremes = self.prices.groupBy("symbol", "_slot").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), levels.alias("ltp"))
        self.extremes = materialize(extremes.withColumn("_d", F.to_date("_first")).withColumn("ltp", F.explode("ltp")))

    def choose(self, windows: DataFrame, reached: Column, with_last: bool = False) -> DataFrame:
        """``windows`` with the slots (``_slot``) in which prices can matter: that in which each
        begins, the first later one with a price that is ``reached`` and, if asked for, its last.

        ``windows``: symbol, ``_from`` to ``_to`` (exclusive), and what ``reached``
        needs; one row for each date ``_d`` that the window touches.
        """
        begins = F.col("_first") <= F.col("_from")
        pairs = self.extremes.join(windows, ["symbol", "_d"]).where(F.col("_first") < F.col("_to"))
        slots = [F.max(F.when(begins, F.col("_slot"))), F.min(F.when(~begins & reached, F.col("_slot")))]
        if with_last:
            slots.append(F.max("_slot"))
        else:
            pairs = pairs.where(begins | reached)
        found = pairs.groupBy(*[c for c in windows.columns if c != "_d"]).agg(F.array(*slots).alias("_slot"))
        return found.withColumn("_slot", F.explode(F.array_distinct(F.array_compact("_slot"))))

    def meet(self, chosen: DataFrame) -> DataFrame:
        """The prices of each chosen slot, with the window's columns."""
        return self.prices.join(chosen.hint("shuffle_hash"), ["symbol", "_slot"])


def _within() -> Column:
    return (F.col("ts") >= F.col("_from")) & (F.col("ts") < F.col("_to"))


class TickPath:
    """Every valid tick once, in (ts, seq) order. ``ticks``: symbol, ts, seq, ltp;
    only those on ``days`` (symbol, _d), if given."""

    def __init__(self, ticks: DataFrame, days: DataFrame | None = None):
        self.slots = PriceSlots(ticks.select("symbol", "ts", "seq", "ltp"), days)

    def _armed(self, state: DataFrame, reached: Column, with_last: bool = False) -> DataFrame:
        windows = state.withColumns({"_from": F.col("from_ts"), "_to": F.col("stop_ts"), "_d": window_days("from_ts", "stop_ts")})
        return self.slots.meet(self.slots.choose(windows, reached, with_last)).where(_within())

    def first_and_last(self, state: DataFrame, crossed: Column) -> DataFrame:
        """Per key: the first price meeting ``crossed`` and the last price, from
        ``from_ts`` (inclusive) to ``stop_ts``."""
        return first_and_last(self._armed(state, crossed, with_last=True), crossed)

    def first_after(self, state: DataFrame, is_stop: Column, is_target: Column, name: str) -> DataFrame:
        """Per key: the first price strictly after (from_ts, from_seq) meeting the
        stop or target condition, flagged ``is_stop``."""
        return first_after(self._armed(state, is_stop | is_target), is_stop, is_target, name)


class ConfigPath:
    """Ticks inside each configuration's session hours, followed over many days.

    ``ticks``: symbol, ts, seq, ltp. ``settings``: config_id, symbol,
    start_minute, stop_minute; they should be stored, as they are read several times.
    The highest and lowest price of each configuration and day tell on which
    day a stop or target is first reached. So a position meets ticks of two
    days at most in each stage: that on which the stage begins, and that on which it ends.
    """

    def __init__(self, ticks: DataFrame, settings: DataFrame):
        self.slots = PriceSlots(ticks.select("symbol", "ts", "seq", "ltp"))
        self.hours = settings.select("config_id", "start_minute", "stop_minute")
        days = self.slots.extremes.select("symbol", "_d").distinct()
        spans = settings.select("config_id", "symbol", "start_minute", "stop_minute").join(days, "symbol")
        spans = spans.withColumn("_span", session_spans("_d")).select("config_id", "symbol", "_d", F.col("_span.from").alias("_from"), F.col("_span.to").alias("_to"))
        # Slots inside the session count by their extremes; of those on its edge, the ticks do.
        met = self.slots.extremes.join(spans, ["symbol", "_d"]).where((F.col("_last") >= F.col("_from")) & (F.col("_first") < F.col("_to")))
        whole = (F.col("_first") >= F.col("_from")) & (F.col("_last") < F.col("_to"))
        edge = self.slots.meet(met.where(~whole).select(*spans.columns, "_slot").distinct()).where(_within())
        own = met.where(whole).select("config_id", "_d", "ltp").unionByName(edge.select("config_id", "_d", "ltp"))
        extremes = own.groupBy("config_id", "_d").agg(F.min("ltp").alias("low"), F.max("ltp").alias("high"))
        self.extremes = materialize(extremes.select("config_id", "_d", F.explode(F.array("low", "high")).alias("ltp")))

    def _chosen(self, days: DataFrame, reached: Column, with_last: bool = False) -> DataFrame:
        spans = days.join(self.hours, "config_id").withColumn("_span", session_spans("_d")).drop("start_minute", "stop_minute")
        windows = spans.withColumns({"_from": F.greatest("from_ts", "_span.from"), "_to": F.least("stop_ts", "_span.to")}).drop("_span")
        return self.slots.choose(windows.where("_from < _to"), reached, with_last)

    def _armed(self, chosen: DataFrame) -> DataFrame:
        return self.slots.meet(chosen).where(_within())

    def first_and_last(self, state: DataFrame, crossed: Column) -> DataFrame:
        """As :meth:`TickPath.first_and_last`, over all days of the window."""
        days = state.withColumn("_d", window_days("from_ts", "stop_ts"))
        return first_and_last(self._armed(self._chosen(days, crossed, with_last=True)), crossed)

    def first_after(self, state: DataFrame, is_stop: Column, is_target: Column, name: str) -> DataFrame:
        """As :meth:`TickPath.first_after`, over the first day and the first later one that reaches a level."""
        later = (F.col("_d") > F.to_date("from_ts")) & (F.col("_d") <= F.to_date("stop_ts"))
        reached = self.extremes.join(state, "config_id").where(later & (is_stop | is_target)).groupBy(*KEY).agg(F.min("_d").alias("_reached"))
        days = F.array_compact(F.array(F.to_date("from_ts"), F.col("_reached")))
        days = state.join(reached, KEY, "left").withColumn("_d", F.explode(days)).drop("_reached")
        return first_after(self._armed(self._chosen(days, is_stop | is_target)), is_stop, is_target, name)


class SampledPath:
    """A price sampled every ``step`` seconds, repeated while no tick arrives.

    ``runs``: symbol, run_start, run_end, ltp — the price holds at sample points
    run_start, run_start + step, ... < run_end (see ``sampling.price_runs``).
    A run is one row however long it lasts, so the work grows with the number
    of price changes, not with the number of sample points.
    """

    def __init__(self, runs: DataFrame, step: int = 1):
        last_moment = F.col("run_end") - F.expr("INTERVAL 1 MICROSECOND")
        days = F.explode(F.sequence(F.to_date("run_start"), F.to_date(last_moment)))
        # A run past midnight has a part on each date.
        self.slots = PriceSlots(runs.withColumn("ts", days).withColumn("ts", F.greatest("run_start", F.col("ts").cast("timestamp_ntz"))))
        self.step = step

    def _ceil(self, ts: Column) -> Column:
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
        unit = self.step * 1_000_000
        up = F.ceil(micros / F.lit(unit)).cast("long") * unit
        return F.timestamp_add("MICROSECOND", up, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    def _armed(self, state: DataFrame, lower: Column, reached: Column, with_last: bool = False) -> DataFrame:
        windows = state.withColumns({"_from": lower, "_to": F.col("stop_ts")}).where("_from < _to").withColumn("_d", window_days("_from", "_to"))
        j = self.slots.meet(self.slots.choose(windows, reached, with_last))
        # The earliest sample point of this run at or after the lower bound,
        # and the last one before the run ends and before the stop.
        first_pt = F.greatest("run_start", "_from")
        last_pt = F.least(
            F.timestamp_add("SECOND", F.lit(-self.step), F.col("run_end")),
            F.timestamp_add("SECOND", F.lit(-self.step), self._ceil(F.col("stop_ts"))),
        )
        return j.withColumn("_p", first_pt).withColumn("_q", last_pt).where(
            (F.col("_p") < F.col("run_end")) & (F.col("_p") < F.col("stop_ts"))
        )

    def first_and_last(self, state: DataFrame, crossed: Column) -> DataFrame:
        armed = self._armed(state, self._ceil(F.col("from_ts")), crossed, with_last=True)
        first = F.struct(F.col("_p").alias("ts"), F.lit(0).cast("long").alias("seq"), F.col("ltp"))
        last = F.struct(F.col("_q").alias("ts"), F.lit(0).cast("long").alias("seq"), F.col("ltp"))
        return armed.groupBy(*KEY).agg(F.min(F.when(crossed, first)).alias("entry"), F.max(last).alias("last"))

    def first_after(self, state: DataFrame, is_stop: Column, is_target: Column, name: str) -> DataFrame:
        armed = self._armed(state, add_seconds(F.col("from_ts"), self.step), is_stop | is_target)
        hit = F.struct(F.col("_p").alias("ts"), F.lit(0).cast("long").alias("seq"), F.col("ltp"), is_stop.alias("is_stop"))
        return armed.where(is_stop | is_target).groupBy(*KEY).agg(F.min(hit).alias(name))


class CurrentRules:
    """Long and short; targets from the fill by percentage; stops per the table above."""

    stop_labels = ["exited_sl1", "exited_sl2", "exited_sl3", "exited_sl4"]
    emits_expiry = True

    def direction(self) -> Column:
        return direction_sign()

    def targets(self, price: Column) -> dict[str, Column]:
        lad = ladder_columns(price, prefix="r")
        return {k: v for k, v in lad.items() if k.startswith("rt")}

    def stops(self) -> list[Column]:
        d = F.col("d")
        return [
            F.col("initial_stop"),
            F.col("rt1") - d * F.col("sl2_points"),
            F.col("rt2") - d * F.col("sl3_points"),
            F.col("rt3") - d * F.col("sl4_points"),
        ]

    def squares_off(self) -> Column:
        return F.lit(True)

    def exit_until(self) -> Column:
        """End of the window in which an open position is watched."""
        return F.col("stop_ts")


def _stage_levels(filled: DataFrame, rules) -> DataFrame:
    """Per filled signal, each stage's stop, target, target guard and lots."""
    out = filled.withColumns(rules.targets(F.col("entry.ltp")))
    stops = rules.stops()
    rem = [F.col("entry_lots")]
    for k in range(1, 4):
        rem.append(rem[-1] - F.col(f"tgt{k}_lots"))
    cols = {}
    for k in range(1, 5):
        cols[f"stop{k}"] = stops[k - 1]
        cols[f"rem_before{k}"] = rem[k - 1]
        if k < 4:
            cols[f"guard{k}"] = (F.col(f"tgt{k}_lots") > 0) & (F.col(f"tgt{k}_lots") <= rem[k - 1])
            cols[f"close{k}"] = F.col(f"tgt{k}_lots")
        else:
            cols["guard4"] = F.lit(True)
            cols["close4"] = rem[3]
    return out.withColumns(cols)


def trade_events(path, signals: DataFrame, rules=None, versions: DataFrame | None = None) -> DataFrame:
    """The ordered ledger of entries, target exits, stop exits, square-offs and
    expiries, one row per event, numbered from 1 within each signal.

    ``path``: a :class:`TickPath` or :class:`SampledPath`. ``signals``: one row
    per (config_id, session_date) with the signal, its stop_ts and the
    configuration's settings columns. ``versions`` (config_id, version_id,
    t1_percent to t4_percent): follow each signal with all target distances
    listed for its configuration, under their version_id. They don't change the
    entry, which is searched once.
    """
    rules = rules or CurrentRules()
    base = materialize(signals.select(*SIGNAL_STATE_COLUMNS).withColumn("d", rules.direction()))
    d = F.col("d")
    crossed = (F.col("entry_lots") > 0) & (d * F.col("ltp") >= d * F.col("trigger_price"))
    start = base.select(*KEY, "symbol", "d", "trigger_price", "entry_lots", F.col("signal_ts").alias("from_ts"), "stop_ts")
    round1 = base.join(path.first_and_last(start, crossed), KEY, "left")
    if versions is not None:
        round1 = round1.drop(*[f"t{k}_percent" for k in range(1, 5)]).join(versions, "config_id")
        round1 = round1.drop("config_id").withColumnRenamed("version_id", "config_id")
    round1 = materialize(round1)
    filled = _stage_levels(round1.where(F.col("entry").isNotNull()), rules)
    return _assemble(round1, _follow(path, filled, rules), rules)


def resumed_events(path, positions: DataFrame, rules) -> DataFrame:
    """Events of positions that an earlier run left open, numbered from 1 within each.

    ``positions`` has the columns of a signal, where signal_ts is the time from
    which prices count, and ``entry_price``, ``remaining_lots`` and ``done``,
    the number of targets reached so far.
    """
    closed = sum((F.when(F.col("done") >= k, F.col(f"tgt{k}_lots")).otherwise(0) for k in range(1, 4)), F.lit(0))
    point = F.struct(F.col("signal_ts").alias("ts"), F.lit(-1).cast("long").alias("seq"), F.col("entry_price").alias("ltp"))
    filled = positions.withColumn("d", rules.direction()).withColumns(
        {"entry_lots": F.col("remaining_lots") + closed, "entry": point, "last": F.lit(None).cast("struct<ts:timestamp_ntz,seq:bigint,ltp:double>")}
    )
    filled = materialize(_stage_levels(filled.drop("remaining_lots"), rules))
    starts = filled.select(*KEY, "done", F.struct("entry.ts", "entry.seq").alias("prev"))
    events = _assemble(filled, _follow(path, filled, rules, starts), rules)
    return events.where("event_no > 1").withColumn("event_no", F.col("event_no") - 1)


def _follow(path, filled: DataFrame, rules, starts: DataFrame | None = None) -> DataFrame:
    """``filled`` with the event of each stage as e1 to e4, null where none came.

    ``starts`` (key, done, prev) lets positions begin after the targets they
    have reached; by default all begin at their entry.
    """
    d = F.col("d")
    prev = starts.where("done = 0").drop("done") if starts is not None else filled.select(*KEY, F.struct("entry.ts", "entry.seq").alias("prev"))
    found = []
    for k in range(1, 5):
        alive = filled.join(prev, KEY).where(F.col(f"rem_before{k}") > 0)
        state = alive.select(
            *KEY, "symbol", "d", rules.exit_until().alias("stop_ts"),
            F.col("prev.ts").alias("from_ts"), F.col("prev.seq").alias("from_seq"),
            F.col(f"stop{k}").alias("_stop"), F.col(f"rt{k}").alias("_target"), F.col(f"guard{k}").alias("_guard"),
        )
        is_stop = d * F.col("ltp") <= d * F.col("_stop")
        is_target = F.col("_guard") & (d * F.col("ltp") >= d * F.col("_target"))
        hit = materialize(path.first_after(state, is_stop, is_target, f"e{k}"))
        found.append(hit)
        prev = hit.where(~F.col(f"e{k}.is_stop")).select(
            *KEY, F.struct(F.col(f"e{k}.ts").alias("ts"), F.col(f"e{k}.seq").alias("seq")).alias("prev")
        )
        if starts is not None:
            prev = prev.unionByName(starts.where(F.col("done") == k).drop("done"))
    state = filled
    for hit in found:
        state = state.join(hit, KEY, "left")
    return state


def _assemble(round1: DataFrame, state: DataFrame, rules) -> DataFrame:
    """Turn per-signal stage results into ordered event rows."""
    events = [
        F.struct(
            F.col("entry.ts").alias("ts"), F.lit("in_position").alias("stage"),
            F.col("entry.ltp").alias("price"), F.col("entry_lots").cast("long").alias("lots"),
            F.col("entry_lots").cast("long").alias("remaining_lots"),
        )
    ]
    open_lots = F.col("entry_lots")
    terminal = F.lit(False)
    for k in range(1, 5):
        e = F.col(f"e{k}")
        is_stop = e["is_stop"]
        rem_before = F.col(f"rem_before{k}")
        lots = F.when(is_stop, rem_before).otherwise(F.col(f"close{k}"))
        left = F.when(is_stop, F.lit(0)).otherwise(rem_before - lots)
        events.append(
            F.when(
                e.isNotNull(),
                F.struct(
                    e["ts"].alias("ts"),
                    F.when(is_stop, F.lit(rules.stop_labels[k - 1])).otherwise(F.lit(f"t{k}_hit")).alias("stage"),
                    e["ltp"].alias("price"), lots.cast("long").alias("lots"), left.cast("long").alias("remaining_lots"),
                ),
            )
        )
        open_lots = F.when(e.isNotNull(), left).otherwise(open_lots)
        terminal = terminal | F.coalesce(is_stop, F.lit(False)) | (F.lit(k == 4) & e.isNotNull())
    events.append(
        F.when(
            ~terminal & (open_lots > 0) & rules.squares_off(),
            F.struct(
                F.col("stop_ts").alias("ts"), F.lit("squared_off_stoptime").alias("stage"),
                F.col("last.ltp").alias("price"), open_lots.cast("long").alias("lots"),
                F.lit(0).cast("long").alias("remaining_lots"),
            ),
        )
    )
    filled_rows = state.select(
        *KEY, "symbol", "direction", F.filter(F.array(*events), lambda x: x.isNotNull()).alias("events")
    )
    rows = filled_rows
    if rules.emits_expiry:
        expired = round1.where(F.col("entry").isNull()).select(
            *KEY, "symbol", "direction",
            F.array(
                F.struct(
                    F.col("stop_ts").alias("ts"), F.lit("expired_stoptime").alias("stage"),
                    F.lit(None).cast("double").alias("price"), F.col("entry_lots").cast("long").alias("lots"),
                    F.col("entry_lots").cast("long").alias("remaining_lots"),
                )
            ).alias("events"),
        )
        rows = rows.unionByName(expired)
    exploded = rows.select(*KEY, "symbol", "direction", F.posexplode("events").alias("pos", "ev"))
    return exploded.select(
        *KEY, (F.col("pos") + 1).cast("int").alias("event_no"), "symbol", "ev.ts", "ev.stage", "direction",
        "ev.price", "ev.lots", "ev.remaining_lots",
    )
