"""Live latest price per instrument.

A streaming aggregation keyed by symbol keeps, in the state store, the latest
valid tick by (ts, seq) and the number of distinct valid ticks. Redelivered
copies repeat a message exactly, including its arrival time, a little later
in the feed; de-duplication on ``seq`` within a watermark on arrival time
drops them while keeping the de-duplication state bounded. A late message
older than the current latest cannot win the ``max_by``.

Each micro-batch's changed rows go to a change log partitioned by batch id;
a batch re-run after a failure overwrites its own partition, so the keyed
table read by :func:`read_latest_prices` is exact across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.streaming.feed import event_time, is_price

PRICE_COLUMNS = ["symbol", "ltp", "ts", "seq", "tick_count"]


def latest_price_updates(feed: DataFrame, copy_window: str = "30 minutes") -> DataFrame:
    """Streaming aggregate: per symbol the latest valid tick and the count of
    distinct valid ticks. ``copy_window``: how much later than the original
    (in arrival time) a redelivered copy may still arrive."""
    arrivals = feed.withColumn("_arrival", event_time("recv_ts")).withWatermark("_arrival", copy_window)
    ticks = arrivals.where(is_price()).dropDuplicatesWithinWatermark(["seq"])
    return ticks.groupBy("symbol").agg(
        F.max_by(F.struct("ltp", "ts", "seq"), F.struct("ts", "seq")).alias("last"),
        F.count(F.lit(1)).alias("tick_count"),
    ).select("symbol", "last.ltp", "last.ts", "last.seq", "tick_count")


def start_price_stream(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, **kw):
    """Start the latest-price stream; returns the StreamingQuery."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    writer = (
        latest_price_updates(feed, **kw).writeStream.outputMode("update")
        .foreachBatch(upsert).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_latest_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed latest-price table: each symbol's row from its latest batch."""
    log = spark.read.parquet(table_path)
    return log.groupBy("symbol").agg(
        F.max_by(F.struct(*PRICE_COLUMNS[1:]), "batch_id").alias("r")
    ).select("symbol", "r.*")
