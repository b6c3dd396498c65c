"""Live bars with an account of every tick that came too late.

A tick is too late when its ``ts`` is more than the allowed lateness behind the
largest ``ts`` that arrived before it, on any instrument. That is decided tick
by tick in arrival order, so the result doesn't depend on how the stream is cut
into micro-batches, as a watermark's would.

Tables under the output root, each written once per micro-batch: ``bars`` that
are complete and never change, ``open_bars`` that later ticks can still reach,
``late_ticks``, and ``clock``, the largest ``ts`` so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.time import add_minutes, add_seconds, hour_grid_floor
from barflow.session import materialize
from barflow.streaming.batches import read_batches, write_batch
from barflow.streaming.feed import HEARTBEAT, is_price

BAR = ["symbol", "bar_ts"]


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


TEXT, TIME, NUMBER, COUNT = T.StringType(), T.TimestampNTZType(), T.DoubleType(), T.LongType()
POINT = _schema(ts=TIME, seq=COUNT, ltp=NUMBER)
PARTIAL_BAR_SCHEMA = _schema(symbol=TEXT, bar_ts=TIME, first=POINT, last=POINT, high=NUMBER, low=NUMBER, volume=COUNT, tick_count=COUNT)
LATE_TICK_SCHEMA = _schema(symbol=TEXT, bar_ts=TIME, seq=COUNT, ts=TIME, recv_ts=TIME, ltp=NUMBER, qty=COUNT)
CLOCK_SCHEMA = _schema(latest=TIME)


def mark_late(ticks: DataFrame, latest: dt.datetime | None, lateness_seconds: int) -> DataFrame:
    """Add ``late`` to ticks with ``ts``, ``recv_ts`` and a distinct ``seq``; ``latest`` is the largest ts before them.

    The running maximum is taken within each second of arrival and carried
    over by one row per second, so no task has to order all ticks.
    """
    timed = ticks.withColumn("_second", F.date_trunc("second", "recv_ts"))
    seconds = timed.groupBy("_second").agg(F.max("ts").alias("_top"))
    earlier = Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.select("_second", F.max("_top").over(earlier).alias("_carried"))
    within = Window.partitionBy("_second").orderBy("recv_ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.lit(latest).cast("timestamp_ntz"), F.col("_carried"), F.max("ts").over(within))
    late = F.coalesce(F.col("ts") < add_seconds(before, -lateness_seconds), F.lit(False))
    return timed.join(seconds, "_second").withColumn("late", late).drop("_second", "_carried")


class LateAwareBars:
    """Bars of ``timeframe`` minutes (a divisor of 60) from a feed that arrives in order of ``recv_ts`` and ``seq``.

    Copies of a message count once; they must arrive in one micro-batch. A
    heartbeat moves time on to its ``ts`` for all that arrives in later batches.
    """

    def __init__(self, root: str, timeframe: int = 5, lateness_minutes: float = 10):
        if 60 % timeframe:
            raise ValueError("timeframe must divide 60")
        self.root, self.timeframe, self.lateness = root.rstrip("/"), timeframe, round(lateness_minutes * 60)

    def start(self, feed: DataFrame, checkpoint: str):
        """Process what the feed holds and stop; a later start with the same checkpoint goes on from there."""
        return feed.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def _table(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        return read_batches(spark, f"{self.root}/{name}", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = self._table(spark, "clock", CLOCK_SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        ticks = batch.where(is_price()).dropDuplicates(["seq"]).select("symbol", "seq", "ts", "recv_ts", "ltp", "qty")
        ticks = materialize(mark_late(ticks, latest, self.lateness).withColumn("bar_ts", hour_grid_floor("ts", self.timeframe)))
        write_batch(ticks.where("late").select(*LATE_TICK_SCHEMA.names), f"{self.root}/late_ticks", batch_id)

        point = F.struct("ts", "seq", "ltp")
        new = ticks.where("not late").groupBy(*BAR).agg(
            F.min(point).alias("first"), F.max(point).alias("last"), F.max("ltp").alias("high"), F.min("ltp").alias("low"),
            F.sum(F.coalesce("qty", F.lit(0))).alias("volume"), F.count("*").alias("tick_count"),
        )
        waiting = self._table(spark, "open_bars", PARTIAL_BAR_SCHEMA).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        merged = materialize(waiting.unionByName(new).groupBy(*BAR).agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.sum("volume").alias("volume"), F.sum("tick_count").alias("tick_count"),
        ))
        top = batch.where(is_price() | (F.col("feed") == HEARTBEAT)).agg(F.max("ts")).first()[0]
        now = max((t for t in (latest, top) if t is not None), default=None)
        complete = F.coalesce(add_minutes("bar_ts", self.timeframe) <= add_seconds(F.lit(now).cast("timestamp_ntz"), -self.lateness), F.lit(False))
        write_batch(merged.where(complete), f"{self.root}/bars", batch_id)
        write_batch(merged.where(~complete), f"{self.root}/open_bars", batch_id)
        write_batch(spark.createDataFrame([(now,)], CLOCK_SCHEMA), f"{self.root}/clock", batch_id)

    def late_ticks(self, spark: SparkSession) -> DataFrame:
        return self._table(spark, "late_ticks", LATE_TICK_SCHEMA).drop("batch_id")

    def bars(self, spark: SparkSession) -> DataFrame:
        """Complete bars with ``dropped_count``, the late ticks that belong to each so far; without a kept tick prices are null."""
        kept = self._table(spark, "bars", PARTIAL_BAR_SCHEMA)
        dropped = self.late_ticks(spark).groupBy(*BAR).agg(F.count("*").alias("dropped_count"))
        none = F.lit(0).cast("bigint")
        return kept.join(dropped, BAR, "full").select(
            *BAR, F.col("first.ltp").alias("open"), "high", "low", F.col("last.ltp").alias("close"),
            *[F.coalesce(c, none).alias(c) for c in ("volume", "tick_count", "dropped_count")],
        )
