"""Strategy settings: load raw text rows, clean and type them, quarantine bad rows.

Each settings line is one configuration, identified by ``config_id`` =
``<symbol>_<row_index>``; the same instrument may appear on many lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.symbols import bare_symbol, file_symbol, qualified_symbol
from barflow.functions.time import parse_hmm

TEXT_FIELDS = (
    ["symbol", "timeframe", "entry_lots"]
    + [f"sl{k}_points" for k in range(1, 5)]
    + [f"tgt{k}_lots" for k in range(1, 5)]
    + [f"t{k}_percent" for k in range(1, 5)]
    + ["start_time", "stop_time", "market", "product_type"]
)

RAW_SETTINGS_SCHEMA = T.StructType(
    [T.StructField("row_index", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in TEXT_FIELDS]
)

# Header names of the settings CSV, in file order, mapped to column names.
CSV_HEADER_NAMES = {
    "Symbol": "symbol",
    "Timeframe": "timeframe",
    "EntryLots": "entry_lots",
    "SL1Points": "sl1_points",
    "Sl2Points": "sl2_points",
    "Sl3Points": "sl3_points",
    "Sl4Points": "sl4_points",
    "Tgt1Lots": "tgt1_lots",
    "Tgt2Lots": "tgt2_lots",
    "Tgt3Lots": "tgt3_lots",
    "Tgt4Lots": "tgt4_lots",
    "T1Percent": "t1_percent",
    "T2Percent": "t2_percent",
    "T3Percent": "t3_percent",
    "T4Percent": "t4_percent",
    "StartTime": "start_time",
    "StopTime": "stop_time",
    "Market": "market",
    "ProductType": "product_type",
}

INT_FIELDS = ["timeframe", "entry_lots"] + [f"tgt{k}_lots" for k in range(1, 5)]
POINT_FIELDS = [f"sl{k}_points" for k in range(1, 5)]
PERCENT_FIELDS = [f"t{k}_percent" for k in range(1, 5)]
NUMBER_FIELDS = INT_FIELDS + POINT_FIELDS + PERCENT_FIELDS
TIME_FIELDS = ["start_time", "stop_time"]

NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

SETTINGS_COLUMNS = (
    ["config_id", "row_index", "symbol", "bare_symbol", "file_symbol", "timeframe", "entry_lots"]
    + POINT_FIELDS
    + [f"tgt{k}_lots" for k in range(1, 5)]
    + PERCENT_FIELDS
    + ["start_minute", "stop_minute", "market", "product_type"]
)


def read_settings_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw settings stored as a Parquet table of text columns."""
    return spark.read.schema(RAW_SETTINGS_SCHEMA).parquet(path)


def read_settings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw settings from the strategy's CSV file, all values read as text.

    Header names are trimmed and mapped to column names; ``row_index`` is the
    zero-based line number among data rows (numbered before any shuffle, file
    order kept by reading the single file as one partition stream).
    """
    raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
    renamed = raw.toDF(*[CSV_HEADER_NAMES.get(c.strip(), c.strip().lower()) for c in raw.columns])
    for name in TEXT_FIELDS:
        if name not in renamed.columns:
            renamed = renamed.withColumn(name, F.lit(None).cast("string"))
    indexed = renamed.withColumn("row_index", F.monotonically_increasing_id())
    # monotonically_increasing_id is increasing but not dense across partitions
    numbered = indexed.withColumn(
        "row_index", (F.row_number().over(_file_order()) - 1).cast("long")
    )
    return numbered.select(*[f.name for f in RAW_SETTINGS_SCHEMA.fields])


def _file_order():
    from pyspark.sql import Window

    return Window.orderBy("row_index")


def _blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def _reject_reason() -> Column:
    checks = []
    for name in NUMBER_FIELDS:
        v = F.col(f"_{name}")
        checks.append(F.when(v.isNotNull() & ~v.rlike(NUMBER_PATTERN), F.lit(f"{name} is not a number")))
    for name in TIME_FIELDS:
        v = F.col(f"_{name}")
        checks.append(F.when(v.isNotNull() & parse_hmm(v).isNull(), F.lit(f"{name} is not a time H:MM")))
    return F.coalesce(*checks)


def classify_settings(raw: DataFrame) -> DataFrame:
    """Trim every value, drop rows without a usable symbol and tag bad rows.

    Returns the raw rows (trimmed, prefixed ``_``) plus ``reject_reason``: NULL
    for good rows, otherwise the first problem found.
    """
    trimmed = raw.select(
        "row_index", *[_blank_to_null(F.col(n)).alias(f"_{n}") for n in TEXT_FIELDS]
    )
    usable = trimmed.where(F.col("_symbol").isNotNull() & (F.lower(F.col("_symbol")) != "nan"))
    return usable.withColumn("reject_reason", _reject_reason())


def _typed(df: DataFrame) -> DataFrame:
    def num(name):
        return F.col(f"_{name}").cast("double")

    sym = F.col("_symbol")
    qual = qualified_symbol(sym)
    cols = {
        "config_id": F.concat(sym, F.lit("_"), F.col("row_index").cast("string")),
        "row_index": F.col("row_index"),
        "symbol": qual,
        "bare_symbol": bare_symbol(qual),
        "file_symbol": file_symbol(qual),
        "timeframe": num("timeframe").cast("int"),
        "entry_lots": F.coalesce(num("entry_lots").cast("long"), F.lit(0).cast("long")),
    }
    for name in POINT_FIELDS:
        cols[name] = F.coalesce(num(name), F.lit(0.0))
    for k in range(1, 5):
        cols[f"tgt{k}_lots"] = F.coalesce(num(f"tgt{k}_lots").cast("long"), F.lit(0).cast("long"))
    for name in PERCENT_FIELDS:
        cols[name] = F.coalesce(num(name), F.lit(1.0))
    cols["start_minute"] = parse_hmm(F.col("_start_time"))
    cols["stop_minute"] = parse_hmm(F.col("_stop_time"))
    cols["market"] = F.coalesce(F.upper(F.col("_market")), F.lit("IO"))
    cols["product_type"] = F.coalesce(F.lower(F.col("_product_type")), F.lit("intraday"))
    return df.select(*[c.alias(n) for n, c in cols.items()])


def clean_settings(raw: DataFrame) -> DataFrame:
    """Typed configurations, one row per accepted settings line (key ``config_id``)."""
    classified = classify_settings(raw)
    return _typed(classified.where(F.col("reject_reason").isNull()))


def rejected_settings(raw: DataFrame) -> DataFrame:
    """Rows that have a symbol but cannot be parsed, with the reason."""
    classified = classify_settings(raw).where(F.col("reject_reason").isNotNull())
    return classified.select(
        "row_index", *[F.col(f"_{n}").alias(n) for n in TEXT_FIELDS], "reject_reason"
    )


def write_settings(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the cleaned settings table and the quarantined rows."""
    clean_settings(raw).write.mode("overwrite").parquet(clean_path)
    rejected_settings(raw).write.mode("overwrite").parquet(quarantine_path)


def load_settings(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned settings from a raw settings Parquet table."""
    return clean_settings(read_settings_table(spark, path))


def can_signal() -> Column:
    """Whether tick-built bars exist for a configuration's timeframe: it divides 60."""
    tf = F.col("timeframe")
    return tf.isNotNull() & (tf > 0) & (tf <= 60) & (F.pmod(F.lit(60), tf) == 0)


def signal_configs(settings: DataFrame) -> DataFrame:
    """Configurations that can signal on tick-built bars."""
    return settings.where(can_signal())
