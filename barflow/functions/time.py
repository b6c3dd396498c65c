"""Time expressions. All timestamps are exchange-local TIMESTAMP_NTZ values.

Working without a zone keeps every computation independent of the session time
zone; a zone is only used when converting broker epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_seconds(ts, seconds) -> Column:
    """ts + seconds (whole seconds, column or int) on a TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(seconds) if not isinstance(seconds, int) else F.lit(seconds), _col(ts))


def add_minutes(ts, minutes) -> Column:
    """ts + minutes (whole minutes, column or int) on a TIMESTAMP_NTZ."""
    return F.timestamp_add("MINUTE", _col(minutes) if not isinstance(minutes, int) else F.lit(minutes), _col(ts))


def epoch_to_local(epoch_seconds, zone: str = "Asia/Kolkata") -> Column:
    """Epoch seconds (UTC) to the exchange's wall-clock time as TIMESTAMP_NTZ."""
    utc_wall = F.timestamp_add("MICROSECOND", F.round(_col(epoch_seconds) * 1_000_000).cast("long"), epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def hour_grid_floor(ts, timeframe, offset=0) -> Column:
    """Start of the bucket holding ``ts`` on a grid that restarts every hour.

    Seconds are dropped and the minute of the hour is floored to a multiple of
    ``timeframe`` after shifting by ``offset`` minutes, so buckets start at
    minutes offset, offset+T, ... of each hour (modulo 60). A timeframe of 60 or
    more therefore floors to the hour (offset 0).
    """
    ts = _col(ts)
    tf = F.lit(timeframe) if isinstance(timeframe, int) else _col(timeframe)
    off = F.lit(offset) if isinstance(offset, int) else _col(offset)
    minute_floor = F.date_trunc("minute", ts).cast("timestamp_ntz")
    shifted = F.pmod(F.minute(ts) - off, F.lit(60))
    back = shifted - (F.floor(shifted / tf) * tf).cast("int")
    return F.timestamp_add("MINUTE", -back, minute_floor)


def parse_hmm(text) -> Column:
    """Minute of day from 'H:MM' text (hour 0-23, minute 0-59); NULL otherwise."""
    t = F.trim(_col(text))
    ok = t.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    hour = F.regexp_extract(t, r"^([0-9]{1,2}):", 1).cast("int")
    minute = F.regexp_extract(t, r":([0-9]{2})$", 1).cast("int")
    valid = ok & (hour <= 23) & (minute <= 59)
    return F.when(valid, hour * 60 + minute)


def bar_color(open_col="open", close_col="close") -> Column:
    """GREEN when close > open, otherwise RED (an unchanged bar is RED)."""
    return F.when(_col(close_col) > _col(open_col), F.lit("GREEN")).otherwise(F.lit("RED"))
