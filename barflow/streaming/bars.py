"""Live tumbling bars, emitted once complete.

Event time comes from the tick's ``ts`` with a watermark of the allowed
lateness: a tick more than that behind the largest ``ts`` of earlier input is
dropped, and a bar is emitted, once and never changed, when the watermark
passes its end. Bars start on the strategy's grid (minute ``offset`` plus a
multiple of the timeframe in every hour), which for timeframes dividing 60
is exactly a tumbling window with ``startTime = offset``.

Validity is evaluated inside the aggregate rather than as a filter before it,
so heartbeat messages still move the watermark; bars with no valid tick are
removed after the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.streaming.feed import event_time, is_price, lateness_interval, to_local

BAR_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "tick_count"]


def live_bars(feed: DataFrame, timeframe: int, lateness_minutes: float | None = 10, offset: int = 0) -> DataFrame:
    """Streaming bars of ``timeframe`` minutes (a divisor of 60), append mode."""
    if 60 % timeframe:
        raise ValueError("timeframe must divide 60")
    timed = feed.withColumn("_et", event_time("ts")).withWatermark("_et", lateness_interval(lateness_minutes))
    # Copies share seq and ts, so they fall in the same window; de-duplicating
    # within the watermark keeps that state bounded by the lateness.
    ticks = timed.dropDuplicatesWithinWatermark(["seq"]).withColumn("_ok", is_price())
    point = F.struct("ts", "seq", "ltp")
    window = F.window("_et", f"{timeframe} minutes", startTime=f"{offset % timeframe} minutes")
    bars = ticks.groupBy("symbol", window.alias("w")).agg(
        F.min(F.when(F.col("_ok"), point)).alias("first"),
        F.max(F.when(F.col("_ok"), point)).alias("last"),
        F.max(F.when(F.col("_ok"), F.col("ltp"))).alias("high"),
        F.min(F.when(F.col("_ok"), F.col("ltp"))).alias("low"),
        F.sum(F.when(F.col("_ok"), F.coalesce(F.col("qty"), F.lit(0)))).alias("volume"),
        F.count(F.when(F.col("_ok"), F.lit(1))).alias("tick_count"),
    )
    return bars.where(F.col("tick_count") > 0).select(
        "symbol", to_local(F.col("w.start")).alias("bar_ts"), F.col("first.ltp").alias("open"), "high", "low",
        F.col("last.ltp").alias("close"), F.col("volume").cast("long").alias("volume"), "tick_count",
    )


def start_bar_stream(
    feed: DataFrame, table_path: str, checkpoint: str, timeframe: int, lateness_minutes: float | None = 10,
    offset: int = 0, available_now: bool = True,
):
    """Append completed bars to the Parquet bar table; returns the StreamingQuery."""
    writer = (
        live_bars(feed, timeframe, lateness_minutes, offset)
        .writeStream.outputMode("append").format("parquet")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
