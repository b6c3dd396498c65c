"""Large jobs leave no more on disk than they need. All prices are made up for the test."""

import datetime as dt
import time

from pyspark.sql import functions as F

from barflow.plans import legacy
from barflow.session import materialize, materialize_buckets, materialize_large


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_shuffle_files_go_once_a_large_table_is_stored(spark):
    rows = spark.range(10_000).select((F.col("id") % 100).alias("k"), "id")
    stores = [lambda: materialize_large(rows.repartition("k")), lambda: materialize_buckets(rows, "k")]
    for store in stores:
        before = shuffle_files(spark)
        store()
        # Spark deletes them in the background.
        end = time.time() + 20
        while (left := shuffle_files(spark) - before) and time.time() < end:
            time.sleep(0.2)
        assert not left


def test_positional_trades_store_the_feed_once(spark, scratch, monkeypatch):
    feed = "seq long, symbol string, ltp double, ts timestamp_ntz, recv_ts timestamp_ntz, qty long, feed string"
    nine = dt.datetime(2026, 2, 2, 9)
    spark.createDataFrame([(1, "NSE:X", 100.0, nine, nine, 1, "ws")], feed).write.parquet(f"{scratch}/tick_messages.parquet")
    hours = spark.createDataFrame([("X_0", "NSE:X", 9 * 60, 15 * 60)], "config_id string, symbol string, start_minute int, stop_minute int")
    monkeypatch.setattr(legacy.tables, "settings", lambda *_: hours)
    stored = []
    monkeypatch.setattr(legacy, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    assert legacy.config_path(spark, scratch).slots.prices.count() == 1
    assert stored == [hours.columns]
