"""Sinks: the append-only journal and per-instrument snapshot folders."""

import datetime as dt
import os

SCHEMA = ("ts timestamp_ntz, config_id string, session_date date, kind string, symbol string, price double, "
          "lots bigint, message string")
DAY = dt.date(2026, 2, 2)


def _record(config, hh, kind="signal"):
    return (dt.datetime(2026, 2, 2, hh, 0), config, DAY, kind, "NSE:X", 100.0, None, f"{kind} at {hh}")


def _files(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_settings_quarantine_keeps_bad_rows_with_a_reason(spark, scratch):
    from barflow.sources.settings import RAW_SETTINGS_SCHEMA, write_settings

    names = [f.name for f in RAW_SETTINGS_SCHEMA.fields]
    good = {"row_index": 0, "symbol": " ABC ", "timeframe": "5.0", "entry_lots": "4", "start_time": "9:20",
            "stop_time": "15:10", "market": "ul"}
    # Made-up bad lines: text in a number, an impossible time, a blank symbol.
    bad_number = {"row_index": 1, "symbol": "XYZ", "timeframe": "5", "entry_lots": "1,000"}
    bad_time = {"row_index": 2, "symbol": "XYZ", "timeframe": "5", "start_time": "25:61"}
    blank = {"row_index": 3, "symbol": "  ", "timeframe": "5"}
    raw = spark.createDataFrame(
        [tuple(r.get(n) for n in names) for r in (good, bad_number, bad_time, blank)], RAW_SETTINGS_SCHEMA
    )
    write_settings(raw, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine"))
    clean = spark.read.parquet(os.path.join(scratch, "clean")).collect()
    assert [(r.config_id, r.symbol, r.timeframe, r.market, r.start_minute) for r in clean] == [
        ("ABC_0", "NSE:ABC", 5, "UL", 560)]
    rejected = {r.row_index: r.reject_reason for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect()}
    assert set(rejected) == {1, 2}
    assert "entry_lots" in rejected[1] and "start_time" in rejected[2]
