"""Fetched price history held against the recorded feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.time import add_minutes
from barflow.session import materialize

SERIES = ["symbol", "timeframe"]


def _slot(ts: Column) -> Column:
    """Number of the timeframe-long slot that holds ``ts``; a bar on any grid touches at most two."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(seconds / (F.col("timeframe") * 60))


def reconcile_bars(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per symbol, timeframe and date with ticks: bars, bars without a tick,
    ticks outside every bar, and the largest relative gap between a bar's close
    and its last tick.

    ``ticks`` are distinct. They meet bars on the slot of time they share, so
    no tick is paired with a whole series. Where bars overlap, a tick belongs
    to each of them but is counted as covered once, by the latest.
    """
    following = F.lead("bar_ts").over(Window.partitionBy(*SERIES).orderBy("bar_ts"))
    spans = bars.select(*SERIES, "bar_ts", add_minutes("bar_ts", F.col("timeframe")).alias("end_ts"), following.alias("next_ts"))
    last_moment = F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")
    slots = spans.withColumn("slot", F.explode(F.sequence(_slot(F.col("bar_ts")), _slot(last_moment))))
    series = bars.select(*SERIES).distinct()
    by_series = ticks.select("symbol", "ts", "seq", "ltp").join(series, "symbol").withColumn("slot", _slot(F.col("ts")))
    inside = by_series.join(slots, [*SERIES, "slot"]).where("ts >= bar_ts AND ts < end_ts")
    covers = F.col("next_ts").isNull() | (F.col("ts") < F.col("next_ts"))
    # Stored, as two results come from it: otherwise ticks would meet bars twice.
    met = materialize(inside.groupBy(*SERIES, "bar_ts", F.to_date("ts").alias("date")).agg(
        F.max(F.struct("ts", "seq", "ltp")).alias("last"), F.count_if(covers).alias("covered")
    ))

    last = met.groupBy(*SERIES, "bar_ts").agg(F.max("last").alias("last"))
    gap = F.abs(F.col("last.ltp") - F.col("close")) / F.nullif(F.col("close"), F.lit(0.0))
    per_date = bars.select(*SERIES, "bar_ts", "close").join(last, [*SERIES, "bar_ts"], "left").groupBy(
        *SERIES, F.to_date("bar_ts").alias("date")
    ).agg(F.count("*").alias("bars"), F.count_if(F.col("last").isNull()).alias("empty_bars"), F.max(gap).alias("max_close_gap"))
    covered = met.groupBy(*SERIES, "date").agg(F.sum("covered").alias("covered"))
    totals = ticks.groupBy("symbol", F.to_date("ts").alias("date")).agg(F.count("*").alias("ticks"))
    out = totals.join(series, "symbol").join(per_date, [*SERIES, "date"], "left").join(covered, [*SERIES, "date"], "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return out.select(
        *SERIES, "date", count("bars").alias("bars"), count("empty_bars").alias("empty_bars"),
        (F.col("ticks") - count("covered")).alias("uncovered_ticks"), "max_close_gap",
    )
