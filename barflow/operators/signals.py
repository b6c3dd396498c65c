"""Two-bar reversal patterns, as-of bar lookups and the first signal per session.

Pattern on bar b with p the previous bar of its series (across gaps and days):

* BUY  when close > open, high < p.high and low < p.low
* SELL when close < open, high > p.high and low > p.low

All comparisons are strict, so an unchanged bar or equal extremes never match.
A bar counts as complete at ``bar_ts + timeframe``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.levels import entry_trigger, initial_stop, ladder_columns
from barflow.functions.time import add_minutes, bar_color

SIGNAL_COLUMNS = [
    "config_id", "session_date", "symbol", "timeframe", "signal_ts", "bar_ts", "direction",
    "sig_high", "sig_low", "trigger_price", "initial_stop",
    "t1", "t2", "t3", "t4", "sl1", "sl2", "sl3", "sl4",
]

SETTING_COLUMNS = (
    ["market", "product_type", "entry_lots"]
    + [f"tgt{k}_lots" for k in range(1, 5)]
    + [f"t{k}_percent" for k in range(1, 5)]
    + [f"sl{k}_points" for k in range(1, 5)]
)


def with_patterns(bars: DataFrame, series: list) -> DataFrame:
    """Adds prev_high, prev_low and direction (BUY, SELL or NULL) to every bar,
    comparing it with the previous bar of its series by bar_ts."""
    w = Window.partitionBy(*series).orderBy("bar_ts")
    out = bars.withColumn("prev_high", F.lag("high").over(w)).withColumn("prev_low", F.lag("low").over(w))
    buy = (F.col("close") > F.col("open")) & (F.col("high") < F.col("prev_high")) & (F.col("low") < F.col("prev_low"))
    sell = (F.col("close") < F.col("open")) & (F.col("high") > F.col("prev_high")) & (F.col("low") > F.col("prev_low"))
    return out.withColumn("direction", F.when(buy, F.lit("BUY")).when(sell, F.lit("SELL")))


def reversal_patterns(bars: DataFrame, series: list) -> DataFrame:
    """Only the bars that form a pattern with their predecessor."""
    return with_patterns(bars, series).where(F.col("direction").isNotNull())


def with_levels(df: DataFrame) -> DataFrame:
    """Adds trigger_price, initial_stop and the ladder t1..t4, sl1..sl4 from the
    signal bar (sig_high, sig_low), direction and the settings columns."""
    out = df.withColumn("trigger_price", entry_trigger()).withColumn("initial_stop", initial_stop())
    return out.withColumns(ladder_columns("trigger_price"))


def latest_bar_at(bars: DataFrame, probes: DataFrame, series: list) -> DataFrame:
    """Backward as-of lookup: for each probe time, the latest bar of its series
    that had ended by then (a bar ending exactly at the probe counts).

    ``bars`` carry their series keys, bar_ts, timeframe and any payload columns;
    ``probes`` carry the series keys and ``probe_ts``. Bars and probes are
    unioned into one time line per series and a running ``last`` picks the bar,
    so the lookup costs one sort per series rather than a range join. Returns
    the probe columns plus a struct ``bar`` (NULL when nothing had ended).
    """
    payload = [c for c in bars.columns if c not in series]
    bar_struct = F.struct(*[F.col(c) for c in payload])
    bar_side = bars.select(
        *series, add_minutes("bar_ts", F.col("timeframe")).alias("_t"), F.lit(0).alias("_kind"),
        bar_struct.alias("bar"), F.lit(None).cast("timestamp_ntz").alias("probe_ts"),
    )
    probe_side = probes.select(
        *series, F.col("probe_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(bar_side.schema["bar"].dataType).alias("bar"), "probe_ts",
    )
    w = Window.partitionBy(*series).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = bar_side.unionByName(probe_side).withColumn("bar", F.last("bar", ignorenulls=True).over(w))
    return line.where(F.col("_kind") == 1).select(*series, "probe_ts", "bar")


def first_signals(bars: DataFrame, sessions: DataFrame, settings: DataFrame) -> DataFrame:
    """The first reversal signal of every session, with its levels.

    ``bars``: (symbol, timeframe, bar_ts, open, high, low, close) for the
    series the sessions need. ``sessions``: session_calendar rows.

    Candidates are the latest bar complete at the first check and the bars that
    complete after the first check and before the stop; the earliest pattern
    wins and fires at max(bar end, first check).
    """
    series = ["symbol", "timeframe"]
    patterned = with_patterns(bars.select(*series, "bar_ts", "open", "high", "low", "close"), series)

    probes = sessions.select(*series, F.col("first_check_ts").alias("probe_ts")).distinct()
    at_first = latest_bar_at(
        patterned.select(*series, "bar_ts", "high", "low", "direction"), probes, series
    ).where(F.col("bar.direction").isNotNull())
    first_check_hits = sessions.join(
        at_first.withColumnRenamed("probe_ts", "first_check_ts"), series + ["first_check_ts"]
    ).select(
        "config_id", "session_date", "symbol", "timeframe", "stop_ts",
        F.col("first_check_ts").alias("signal_ts"),
        F.col("bar.bar_ts").alias("bar_ts"), F.col("bar.direction").alias("direction"),
        F.col("bar.high").alias("sig_high"), F.col("bar.low").alias("sig_low"),
    )

    # Pattern bars completing inside (first_check, stop): an equi-join on the
    # series and the completion date, then the range predicate. A session
    # touches at most a few dates, so no series is paired with every session.
    pattern_bars = patterned.where(F.col("direction").isNotNull()).withColumn(
        "end_ts", add_minutes("bar_ts", F.col("timeframe"))
    ).withColumn("end_date", F.to_date("end_ts"))
    session_days = sessions.withColumn(
        "end_date", F.explode(F.sequence(F.to_date("first_check_ts"), F.to_date("stop_ts")))
    )
    later = session_days.join(pattern_bars, series + ["end_date"]).where(
        (F.col("end_ts") > F.col("first_check_ts")) & (F.col("end_ts") < F.col("stop_ts"))
    )
    later_first = later.groupBy("config_id", "session_date").agg(
        F.min_by(
            F.struct("symbol", "timeframe", "stop_ts", "end_ts", "bar_ts", "direction", "high", "low"), "end_ts"
        ).alias("s")
    ).select(
        "config_id", "session_date", "s.symbol", "s.timeframe", "s.stop_ts",
        F.col("s.end_ts").alias("signal_ts"), "s.bar_ts", "s.direction",
        F.col("s.high").alias("sig_high"), F.col("s.low").alias("sig_low"),
    )

    # A first-check hit always precedes any later bar of the same session.
    chosen = first_check_hits.unionByName(
        later_first.join(first_check_hits.select("config_id", "session_date"), ["config_id", "session_date"], "left_anti")
    )
    full = chosen.join(settings.select("config_id", *SETTING_COLUMNS), "config_id")
    return with_levels(full)


def signal_columns(signals: DataFrame) -> DataFrame:
    return signals.select(*SIGNAL_COLUMNS)


def bars_asof(bars: DataFrame, sessions: DataFrame, lookback_days: int = 17) -> DataFrame:
    """For each session's first check, the latest bar complete by then and its
    predecessor, both within ``lookback_days`` before the probe's date."""
    series = ["symbol", "timeframe"]
    w = Window.partitionBy(*series).orderBy("bar_ts")
    with_prev = bars.select(*series, "bar_ts", "open", "high", "low", "close").withColumn(
        "prev", F.lag(F.struct("bar_ts", "high", "low")).over(w)
    )
    probes = sessions.select(*series, F.col("first_check_ts").alias("probe_ts")).distinct()
    found = latest_bar_at(with_prev, probes, series)
    floor = F.date_sub(F.to_date("probe_ts"), lookback_days).cast("timestamp_ntz")
    found = found.where(F.col("bar").isNotNull() & (F.col("bar.bar_ts") >= floor))
    prev_ok = F.col("bar.prev.bar_ts") >= floor
    joined = sessions.join(found.withColumnRenamed("probe_ts", "first_check_ts"), series + ["first_check_ts"])
    return joined.select(
        "config_id", "session_date", F.col("first_check_ts").alias("probe_ts"),
        F.col("bar.bar_ts").alias("last_bar_ts"), F.col("bar.open").alias("last_open"),
        F.col("bar.high").alias("last_high"), F.col("bar.low").alias("last_low"),
        F.col("bar.close").alias("last_close"),
        F.when(prev_ok, F.col("bar.prev.bar_ts")).alias("prev_bar_ts"),
        F.when(prev_ok, F.col("bar.prev.high")).alias("prev_high"),
        F.when(prev_ok, F.col("bar.prev.low")).alias("prev_low"),
    )


def first_bar_seen(asof: DataFrame) -> DataFrame:
    """One observation record per session: the latest complete bar at the first check."""
    return asof.select(
        "config_id", "session_date", F.col("probe_ts").alias("observed_ts"),
        F.col("last_bar_ts").alias("bar_ts"), F.col("last_open").alias("open"),
        F.col("last_high").alias("high"), F.col("last_low").alias("low"),
        F.col("last_close").alias("close"), bar_color("last_open", "last_close").alias("color"),
    )


def signal_level_rows(patterns: DataFrame, settings: DataFrame) -> DataFrame:
    """Levels for every pattern bar under every configuration of its series."""
    joined = patterns.join(
        settings.select("config_id", "symbol", "timeframe", *SETTING_COLUMNS), ["symbol", "timeframe"]
    ).withColumnRenamed("high", "sig_high").withColumnRenamed("low", "sig_low")
    return with_levels(joined).select(
        "config_id", "bar_ts", "direction", "trigger_price", "initial_stop",
        "t1", "t2", "t3", "t4", "sl1", "sl2", "sl3", "sl4",
    )


def pattern_study(bars: DataFrame, horizons: list[int]) -> DataFrame:
    """What prices did after reversal patterns, beside what they did after any bar.

    A bar's move at horizon h is the change in percent from its close to that
    of the h-th later bar of its series; both must be above 0. Returns, per
    timeframe, direction and horizon, the number of patterns with a move, their
    mean move in the pattern's direction and the share that went that way, and
    the same figures over all bars.
    """
    series = ["symbol", "timeframe"]
    line = Window.partitionBy(*series).orderBy("bar_ts")
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(line).alias("close")) for h in horizons])
    moves = with_patterns(bars, series).withColumn("later", later).where("close > 0")
    moves = moves.select("timeframe", "direction", "close", F.explode("later").alias("later")).where("later.close > 0")
    move = F.lit(100) * (F.col("later.close") - F.col("close")) / F.col("close")
    # One pass over the bars; what follows has a few rows per timeframe.
    sums = moves.groupBy("timeframe", "direction", F.col("later.horizon").alias("horizon")).agg(
        F.count("*").alias("n"), F.sum(move).alias("total"), F.count_if(move > 0).alias("up"), F.count_if(move < 0).alias("down")
    )
    everywhere = Window.partitionBy("timeframe", "horizon")
    sums = sums.withColumns({f"all_{c}": F.sum(c).over(everywhere) for c in ("n", "total", "up", "down")})
    buy = F.col("direction") == "BUY"

    def figures(prefix: str) -> tuple:
        n, total, up, down = (F.col(prefix + c) for c in ("n", "total", "up", "down"))
        return n, F.when(buy, total).otherwise(-total) / n, F.when(buy, up).otherwise(down) / n

    names = ["patterns", "mean_move", "hit_share", "bars", "base_move", "base_share"]
    found = [c.alias(name) for c, name in zip(figures("") + figures("all_"), names)]
    return sums.where("direction IS NOT NULL").select("timeframe", "direction", "horizon", *found)
