"""Ingest jobs: idempotent history upserts and a restartable tick landing stream."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from barflow.plans import bars, tables
from barflow.sources.candles import CANDLE_PAYLOAD_SCHEMA, history_bars, read_bar_table, upsert_candles
from barflow.sources.ticks import TICK_MESSAGE_SCHEMA, land_ticks, landed_ticks, read_landed_ticks, start_tick_landing_stream


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_upsert_is_idempotent(spark, sf001, scratch):
    payloads = tables.payloads(spark, sf001)
    path = os.path.join(scratch, "bars")
    upsert_candles(payloads, path)
    first = read_bar_table(spark, path)
    assert _same(first, history_bars(payloads))
    before = spark.read.parquet(path).count()
    upsert_candles(payloads, path)
    assert spark.read.parquet(path).count() == before
    assert _same(read_bar_table(spark, path), first)


def test_history_upsert_in_two_loads_equals_one(spark, sf001, scratch):
    payloads = tables.payloads(spark, sf001)
    cut = payloads.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    path = os.path.join(scratch, "bars")
    upsert_candles(payloads.where(F.col("request_id") <= cut), path)
    upsert_candles(payloads.where(F.col("request_id") > cut), path)
    assert _same(read_bar_table(spark, path), bars.candle_history_ingest(spark, sf001))


def test_older_fetches_and_other_months_leave_stored_bars_alone(spark, scratch):
    def fetched(request, day, hour, *closes):
        """One answer with five-minute bars from 09:15 on, exchange time."""
        start = dt.datetime(2026, *day, 3, 45, tzinfo=dt.UTC).timestamp()
        candles = [[start + 300 * k, 1.0, 1.0, 1.0, c, None] for k, c in enumerate(closes)]
        return (request, "NSE:A", "5", None, None, dt.datetime(2026, *day, hour), "ok", candles)

    def load(*rows):
        upsert_candles(spark.createDataFrame(rows, CANDLE_PAYLOAD_SCHEMA), path)
        stored = spark.read.parquet(path)
        assert stored.count() == stored.select("symbol", "timeframe", "bar_ts").distinct().count()
        return sorted((r["bar_ts"].month, r["close"], r["request_id"]) for r in stored.collect())

    path = os.path.join(scratch, "bars")
    assert load(fetched(1, (1, 5), 10, 1.0), fetched(2, (2, 5), 12, 2.0)) == [(1, 1.0, 1), (2, 2.0, 2)]
    january = glob.glob(f"{path}/timeframe=5/month=2026-01/*.parquet")
    assert load(fetched(3, (2, 5), 11, 7.0, 8.0)) == [(1, 1.0, 1), (2, 2.0, 2), (2, 8.0, 3)]
    assert load(fetched(4, (2, 5), 13, 9.0)) == [(1, 1.0, 1), (2, 8.0, 3), (2, 9.0, 4)]
    assert glob.glob(f"{path}/timeframe=5/month=2026-01/*.parquet") == january


def test_tick_landing_stream_restarts_without_loss_or_copies(spark, sf001, scratch):
    msgs = tables.messages(spark, sf001)
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    mid = msgs.agg(F.percentile_approx("seq", 0.5)).first()[0]
    msgs.where(F.col("seq") <= mid).coalesce(1).write.parquet(os.path.join(feed, "a"))

    def run():
        stream = spark.readStream.schema(TICK_MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(feed)
        start_tick_landing_stream(stream, f"{out}/ticks", f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()

    run()
    # The second file repeats every message of the first half (redelivery)
    # and adds the second half.
    msgs.coalesce(1).write.parquet(os.path.join(feed, "b"))
    run()
    landed = spark.read.parquet(f"{out}/ticks")
    assert landed.groupBy("seq").count().where("count > 1").count() == 0
    cols = landed_ticks(msgs).columns
    got = sorted(tuple(r) for r in landed.select(*cols).collect())
    assert got == sorted(tuple(r) for r in landed_ticks(msgs).collect())


def test_ticks_landed_in_two_interleaved_parts_equal_one_load(spark, sf001, scratch):
    msgs = tables.messages(spark, sf001)
    ticks, bad = os.path.join(scratch, "ticks"), os.path.join(scratch, "bad")
    for part in (F.col("seq") % 10 > 0, F.col("seq") % 10 == 0, F.lit(True)):
        land_ticks(msgs.where(part), ticks, bad)
    expected = landed_ticks(msgs)
    landed = read_landed_ticks(spark, ticks).select(*expected.columns)
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, expected.collect()))
    invalid = msgs.where("symbol is null or ltp is null or ltp <= 0").select("seq").distinct().count()
    assert spark.read.parquet(bad).count() == invalid


def test_landing_nothing_gives_an_empty_table(spark, sf001, scratch):
    ticks = os.path.join(scratch, "ticks")
    land_ticks(tables.messages(spark, sf001).limit(0), ticks, os.path.join(scratch, "bad"))
    assert read_landed_ticks(spark, ticks).count() == 0


def test_positions_before_the_first_signal_are_none(spark, sf001, scratch):
    from datetime import datetime

    from barflow.plans.views import position_refresh

    path = os.path.join(scratch, "positions")
    assert position_refresh(spark, sf001, datetime(2026, 2, 4), path).count() >= 0
    assert position_refresh(spark, sf001, datetime(2020, 1, 1), path).count() == 0


def test_every_journal_record_names_its_symbol(spark, sf001, scratch):
    from barflow.plans.trades import trade_journal

    journal = trade_journal(spark, sf001, os.path.join(scratch, "journal"))
    assert journal.where("kind = 'first_bar'").count() > 0
    assert journal.where("symbol is null").count() == 0
