"""Broker history payloads: one row per answered request, bars as arrays.

Each element of ``candles`` is ``[epoch seconds UTC, open, high, low, close,
volume]``. A candle is *complete* in a payload when it had ended by the time
the payload was fetched; overlapping fetches repeat bars, and a later fetch may
hold different (corrected or final) values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.time import add_minutes, epoch_to_local
from barflow.session import materialize
from barflow.sources.paths import path_exists

CANDLE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("resolution", T.StringType(), True),
        T.StructField("range_from", T.StringType(), True),
        T.StructField("range_to", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("candles", T.ArrayType(T.ArrayType(T.DoubleType())), True),
    ]
)

BAR_COLUMNS = ["symbol", "timeframe", "bar_ts", "open", "high", "low", "close", "volume"]
BAR_KEY = ["symbol", "timeframe", "bar_ts"]
DAILY_TIMEFRAME = 1440

STORED_BAR_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("bar_ts", T.TimestampNTZType())]
    + [T.StructField(price, T.DoubleType()) for price in ("open", "high", "low", "close")]
    + [
        T.StructField("volume", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("timeframe", T.IntegerType()),
        T.StructField("month", T.StringType()),
    ]
)
BAR_PARTITION = ["timeframe", "month"]


def read_candle_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CANDLE_PAYLOAD_SCHEMA).parquet(path)


def resolution_minutes(resolution) -> Column:
    """Bar length in minutes: the resolution number, 1440 for daily ('D')."""
    r = F.upper(F.trim(F.col(resolution) if isinstance(resolution, str) else resolution))
    return F.when(r.isin("D", "1D"), F.lit(DAILY_TIMEFRAME)).otherwise(F.expr("try_cast(trim(resolution) AS INT)"))


def candle_rows(payloads: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """Every candle of every payload as a typed bar row with its fetch metadata.

    Columns: symbol, timeframe, bar_ts, open, high, low, close, volume,
    request_id, fetched_at, complete. Payloads with null candles give nothing.
    """
    exploded = payloads.select(
        "request_id",
        "symbol",
        resolution_minutes("resolution").alias("timeframe"),
        "fetched_at",
        F.explode("candles").alias("c"),
    )
    c = F.col("c")
    bars = exploded.select(
        "symbol",
        "timeframe",
        epoch_to_local(F.get(c, 0), zone).alias("bar_ts"),
        F.get(c, 1).alias("open"),
        F.get(c, 2).alias("high"),
        F.get(c, 3).alias("low"),
        F.get(c, 4).alias("close"),
        F.get(c, 5).cast("long").alias("volume"),
        "request_id",
        "fetched_at",
    ).where(F.col("timeframe").isNotNull() & F.col("bar_ts").isNotNull())
    return bars.withColumn("complete", add_minutes("bar_ts", F.col("timeframe")) <= F.col("fetched_at"))


def _latest_copy(rows: DataFrame) -> DataFrame:
    """One row per (symbol, timeframe, bar_ts): the copy of the latest fetch.

    A keyed max over (fetched_at, request_id) with map-side partial
    aggregation, so repeated bars collapse before the shuffle.
    """
    latest = rows.groupBy("symbol", "timeframe", "bar_ts").agg(
        F.max(
            F.struct(
                "fetched_at", "request_id", "open", "high", "low", "close", "volume"
            )
        ).alias("m")
    )
    return latest.select(
        "symbol", "timeframe", "bar_ts",
        "m.open", "m.high", "m.low", "m.close", "m.volume", "m.request_id", "m.fetched_at",
    )


def history_bars(payloads: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """The clean bar table: one row per bar complete in at least one payload,
    with the values of the latest fetch that holds it complete. Forming copies
    never win."""
    rows = candle_rows(payloads, zone).where("complete")
    return _latest_copy(rows).select(*BAR_COLUMNS, "request_id")


def bars_known_at(payloads: DataFrame, as_of, zone: str = "Asia/Kolkata") -> DataFrame:
    """Bars as a process would hold them at ``as_of``: for each bar the copy of
    the latest fetch made by then, complete or still forming."""
    rows = candle_rows(payloads, zone).where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return _latest_copy(rows).select(*BAR_COLUMNS)


def upsert_candles(payloads: DataFrame, table_path: str, zone: str = "Asia/Kolkata") -> None:
    """Merge history into the bar table at ``table_path``, keyed by symbol, timeframe and bar_ts.

    A bar is replaced only by a complete copy of a later fetch, so the order of
    loads doesn't matter and a repeated load changes nothing. The table is
    partitioned by timeframe and month; only partitions with a new or changed
    bar are written again, each by as many tasks as its size asks for.
    """
    spark = payloads.sparkSession
    loaded = _latest_copy(candle_rows(payloads, zone).where("complete"))
    loaded = loaded.withColumn("month", F.date_format("bar_ts", "yyyy-MM")).select(*STORED_BAR_SCHEMA.names)
    if path_exists(spark, table_path):
        stored = spark.read.schema(STORED_BAR_SCHEMA).parquet(table_path)
        at_hand = stored.join(loaded.select(*BAR_PARTITION).distinct(), BAR_PARTITION, "left_semi")
        fetch = F.struct("fetched_at", "request_id")
        known = at_hand.select(*BAR_KEY, "month", fetch.alias("known"))
        newer = loaded.join(known, [*BAR_KEY, "month"], "left").where(F.col("known").isNull() | (fetch > F.col("known")))
        # Stored, as it tells both which partitions change and what they gain.
        newer = materialize(newer.select(*STORED_BAR_SCHEMA.names))
        kept = stored.join(newer.select(*BAR_PARTITION).distinct(), BAR_PARTITION, "left_semi").join(newer, BAR_KEY, "left_anti")
        # Dynamic overwriting replaces partitions when all tasks are done, so they can be read until then.
        loaded = kept.select(*STORED_BAR_SCHEMA.names).unionByName(newer)
    loaded.hint("rebalance", *BAR_PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *BAR_PARTITION
    ).parquet(table_path)


def read_bar_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The bar table written by :func:`upsert_candles`, which holds one row per key."""
    return spark.read.schema(STORED_BAR_SCHEMA).parquet(table_path).select(*BAR_COLUMNS, "request_id")
