"""The price feed: one row per received message.

A message is a valid tick when it has a symbol and a positive last price.
Redelivered messages are exact copies sharing ``seq``; consumers whose result
depends on multiplicity (counts, volume sums, ranks) use :func:`distinct_ticks`,
while first/last/min/max consumers use :func:`valid_ticks` and skip the
de-duplication shuffle, since exact copies cannot change those results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.sources.paths import path_exists

TICK_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("ltp", T.DoubleType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("recv_ts", T.TimestampNTZType(), True),
        T.StructField("qty", T.LongType(), True),
        T.StructField("feed", T.StringType(), True),
    ]
)

LANDED_COLUMNS = ["seq", "symbol", "ltp", "ts", "recv_ts", "qty", "feed", "trade_date"]


def read_tick_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TICK_MESSAGE_SCHEMA).parquet(path)


def is_valid_tick() -> Column:
    return F.col("symbol").isNotNull() & F.col("ltp").isNotNull() & (F.col("ltp") > 0)


def invalid_reason() -> Column:
    return (
        F.when(F.col("symbol").isNull(), F.lit("missing symbol"))
        .when(F.col("ltp").isNull(), F.lit("missing ltp"))
        .when(F.col("ltp") <= 0, F.lit("ltp not positive"))
    )


def valid_ticks(messages: DataFrame) -> DataFrame:
    """Valid ticks, copies kept (only for consumers insensitive to copies)."""
    return messages.where(is_valid_tick())


def distinct_ticks(messages: DataFrame) -> DataFrame:
    """Valid ticks, one row per ``seq``."""
    return valid_ticks(messages).dropDuplicates(["seq"])


def landed_ticks(messages: DataFrame) -> DataFrame:
    """The clean tick table: one row per valid distinct seq with its trading date."""
    return distinct_ticks(messages).select(
        "seq", "symbol", "ltp", "ts", "recv_ts", "qty", "feed", F.to_date("ts").alias("trade_date")
    )


def quarantined_ticks(messages: DataFrame) -> DataFrame:
    """Invalid messages with the reason they were set aside."""
    return messages.where(~is_valid_tick()).withColumn("reason", invalid_reason())


def append_new(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Append rows whose ``seq`` the table at ``path`` doesn't hold yet.

    With ``partition``, only the table's partitions that the rows touch are
    searched, and each is written by as many tasks as its size asks for.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        if partition:
            stored = stored.join(rows.select(partition).distinct(), partition, "left_semi")
        rows = rows.join(stored.select("seq"), "seq", "left_anti").select(*rows.columns)
    if partition:
        rows.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)
    else:
        rows.write.mode("append").parquet(path)


def land_ticks(messages: DataFrame, ticks_path: str, quarantine_path: str) -> None:
    """Batch landing: add clean ticks, partitioned by trade date, and the quarantine.

    Messages landed before stay and are not repeated, so late ones can follow
    for any date and a repeated load changes nothing.
    """
    append_new(landed_ticks(messages), ticks_path, "trade_date")
    append_new(quarantined_ticks(messages).dropDuplicates(["seq"]), quarantine_path)


def start_tick_landing_stream(
    messages: DataFrame, ticks_path: str, quarantine_path: str, checkpoint: str, trigger_once: bool = True
):
    """Streaming landing with exactly-once output across restarts.

    Each micro-batch is de-duplicated against itself and against seqs already
    landed for the batch's trade dates, then appended; the checkpoint records
    which input files were consumed, so a restart neither loses nor repeats
    messages. Returns the started StreamingQuery.
    """

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(landed_ticks(batch), ticks_path, "trade_date")
        quarantined_ticks(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            quarantine_path
        )

    writer = messages.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_landed_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The landed table, also when no tick has been landed yet."""
    schema = T.StructType([*TICK_MESSAGE_SCHEMA, T.StructField("trade_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(path).select(*LANDED_COLUMNS)
