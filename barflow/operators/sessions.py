"""Sessions: each configuration's trading window on each trading date.

Start and stop are minutes of day on the settings row. A session whose stop is
before its start runs overnight and ends the next day. ``first_check_ts`` is
one second after the start, when a running process first looks for a signal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.time import add_minutes, add_seconds
from barflow.sources.ticks import valid_ticks

SESSION_COLUMNS = ["config_id", "symbol", "timeframe", "session_date", "start_ts", "stop_ts", "first_check_ts"]


def trading_dates(messages: DataFrame) -> DataFrame:
    """Distinct (symbol, date) with at least one valid tick (partial aggregation
    collapses each partition's ticks before the shuffle)."""
    return valid_ticks(messages).select("symbol", F.to_date("ts").alias("date")).distinct()


def overnight() -> Column:
    return F.coalesce(F.col("stop_minute") < F.col("start_minute"), F.lit(False))


def session_calendar(settings: DataFrame, dates: DataFrame) -> DataFrame:
    """One session per configuration with a timeframe and date D on which its
    symbol trades, plus the day before such a date for overnight sessions.

    start_ts = D + start (midnight when absent); stop_ts = D + stop, plus a day
    when overnight; D + 1 day when the stop is absent.
    """
    configs = settings.where(F.col("timeframe").isNotNull()).select(
        "config_id", "symbol", "timeframe", "start_minute", "stop_minute"
    )
    joined = configs.join(dates, "symbol")
    session_days = joined.select(
        "config_id", "symbol", "timeframe", "start_minute", "stop_minute",
        F.explode(
            F.when(overnight(), F.array(F.col("date"), F.date_sub("date", 1))).otherwise(F.array(F.col("date")))
        ).alias("session_date"),
    ).distinct()
    day = F.col("session_date").cast("timestamp_ntz")
    start_ts = add_minutes(day, F.coalesce(F.col("start_minute"), F.lit(0)))
    stop_ts = (
        F.when(F.col("stop_minute").isNull(), F.timestamp_add("DAY", F.lit(1), day))
        .when(overnight(), F.timestamp_add("DAY", F.lit(1), add_minutes(day, F.col("stop_minute"))))
        .otherwise(add_minutes(day, F.col("stop_minute")))
    )
    return session_days.select(
        "config_id", "symbol", "timeframe", "session_date",
        start_ts.alias("start_ts"), stop_ts.alias("stop_ts"), add_seconds(start_ts, 1).alias("first_check_ts"),
    )


def in_session_ticks(settings: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each configuration's ticks whose time of day lies in its session window.

    ``start <= t <= stop`` at full precision; when start > stop the window wraps
    midnight (``t >= start or t <= stop``) and the morning part belongs to the
    previous day's session. A missing bound keeps every tick.
    """
    configs = settings.select("config_id", "symbol", "start_minute", "stop_minute")
    joined = ticks.select("seq", "symbol", "ts", "ltp").join(configs, "symbol")
    return joined.where(in_session()).select("config_id", "seq", session_day().alias("session_date"), "ts", "ltp")


def session_day() -> Column:
    """The date of the session that ``ts`` falls in: the day before for the morning part of an overnight session."""
    morning = F.coalesce((F.col("start_minute") > F.col("stop_minute")) & (time_of_day() <= _micros("stop_minute")), F.lit(False))
    return F.when(morning, F.date_sub(F.to_date("ts"), 1)).otherwise(F.to_date("ts"))


def time_of_day() -> Column:
    """Microseconds since midnight at ``ts``."""
    return F.timestamp_diff("MICROSECOND", F.to_date("ts").cast("timestamp_ntz"), F.col("ts"))


def _micros(minute: str) -> Column:
    return F.col(minute).cast("long") * 60_000_000


def in_session() -> Column:
    """Whether the time of day of ``ts`` lies between ``start_minute`` and ``stop_minute``, as in :func:`in_session_ticks`."""
    after, before = time_of_day() >= _micros("start_minute"), time_of_day() <= _micros("stop_minute")
    no_bound = F.col("start_minute").isNull() | F.col("stop_minute").isNull()
    return no_bound | F.when(F.col("start_minute") > F.col("stop_minute"), after | before).otherwise(after & before)


def session_spans(date: str) -> Column:
    """The parts of ``date`` that :func:`in_session` accepts, one row for each: a struct of ``from`` and ``to`` (exclusive)."""
    day = F.col(date).cast("timestamp_ntz")
    midnight = F.timestamp_add("DAY", F.lit(1), day)
    start = add_minutes(day, F.col("start_minute"))
    stop = add_minutes(day, F.col("stop_minute")) + F.expr("INTERVAL 1 MICROSECOND")
    span = lambda begin, end: F.struct(begin.alias("from"), end.alias("to"))
    no_bound = F.col("start_minute").isNull() | F.col("stop_minute").isNull()
    parts = F.when(no_bound, F.array(span(day, midnight))).when(
        F.col("start_minute") > F.col("stop_minute"), F.array(span(day, stop), span(start, midnight))
    ).otherwise(F.array(span(start, stop)))
    return F.explode(parts)
