"""Account order and trade book snapshots, one row per book entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOK_ENTRY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("alt_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.IntegerType()),
        T.StructField("order_type", T.IntegerType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("filled_qty", T.LongType()),
        T.StructField("limit_price", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("placed_at", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
    ]
)
ORDER_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("book", T.StringType()),
        T.StructField("taken_at", T.TimestampNTZType()),
        T.StructField("entries", T.ArrayType(BOOK_ENTRY)),
    ]
)
ORDER_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("order_type", T.IntegerType()),
        T.StructField("limit_price", T.DoubleType()),
        T.StructField("qty", T.LongType()),
    ]
)
ENTRY_FIELDS = [f.name for f in BOOK_ENTRY.fields]


def read_order_books(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDER_BOOK_SCHEMA).parquet(path)


def read_order_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDER_CHANGE_SCHEMA).parquet(path)


def book_entries(books: DataFrame) -> DataFrame:
    """One row per entry with its 0-based position in the book; nulls kept,
    repeated entries kept, empty books give nothing."""
    exploded = books.select(
        "snapshot_id", "account", "book", "taken_at", F.posexplode("entries").alias("book_pos", "e")
    )
    return exploded.select(
        "snapshot_id", F.col("book_pos").cast("int").alias("book_pos"), "account", "book", "taken_at",
        *[F.col("e")[f].alias(f) for f in ENTRY_FIELDS],
    )
