"""Quote payloads: the broker's answer to a quote request, flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE_VALUE = T.StructType(
    [T.StructField("lp", T.DoubleType()), T.StructField("ask", T.DoubleType()), T.StructField("bid", T.DoubleType())]
)
QUOTE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField(
            "d",
            T.ArrayType(T.StructType([T.StructField("n", T.StringType()), T.StructField("v", QUOTE_VALUE)])),
        ),
    ]
)


def read_quote_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUOTE_PAYLOAD_SCHEMA).parquet(path)


def quotes_flat(payloads: DataFrame) -> DataFrame:
    """Last price, ask and bid from the first quote entry; a zero or missing
    ask or bid falls back to the last price; no entry gives NULLs."""
    v = F.get(F.col("d"), 0)["v"]
    lp = v["lp"]
    return payloads.select(
        "quote_id", "symbol", "fetched_at", lp.alias("ltp"),
        F.coalesce(F.nullif(v["ask"], F.lit(0.0)), lp).alias("ask"),
        F.coalesce(F.nullif(v["bid"], F.lit(0.0)), lp).alias("bid"),
    )
