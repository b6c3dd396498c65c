"""Readers for the input tables under a root folder, and shared derived inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import price_bars
from barflow.operators.sessions import session_calendar, trading_dates
from barflow.sources.candles import history_bars, read_candle_payloads
from barflow.sources.settings import load_settings, signal_configs
from barflow.sources.ticks import read_tick_messages, valid_ticks


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def settings(spark: SparkSession, root: str) -> DataFrame:
    return load_settings(spark, table_path(root, "strategy_settings"))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_tick_messages(spark, table_path(root, "tick_messages"))


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_candle_payloads(spark, table_path(root, "candle_payloads"))


def history(spark: SparkSession, root: str) -> DataFrame:
    return history_bars(payloads(spark, root))


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return session_calendar(settings(spark, root), trading_dates(messages(spark, root)))


def signal_sessions(spark: SparkSession, root: str) -> DataFrame:
    return session_calendar(signal_configs(settings(spark, root)), trading_dates(messages(spark, root)))


def config_bars(spark: SparkSession, root: str) -> DataFrame:
    """Tick-built prices for every (symbol, timeframe) that a signalling configuration uses."""
    return price_bars(messages(spark, root), signal_configs(settings(spark, root)))


def midday(date: dt.date | None) -> dt.datetime:
    """12:30 on ``date``; a mid-session time shows positions in every stage."""
    return dt.datetime.combine(date or dt.date(1970, 1, 1), dt.time(12, 30))


def default_as_of(spark: SparkSession, root: str) -> dt.datetime:
    """Default evaluation time: 12:30 on the last date with a valid tick."""
    return midday(valid_ticks(messages(spark, root)).agg(F.max(F.to_date("ts"))).first()[0])


def default_fetch_time(spark: SparkSession, root: str) -> dt.datetime:
    """Default evaluation time of history lookups: 12:30 on the date of the last fetch."""
    return midday(payloads(spark, root).agg(F.max(F.to_date("fetched_at"))).first()[0])


def default_history_date(spark: SparkSession, root: str) -> dt.date:
    """Default as-of date for history lookups: the last daily bar's date."""
    last = (
        history(spark, root).where("timeframe = 1440").agg(F.max(F.to_date("bar_ts")).alias("d")).first()["d"]
    )
    return last or dt.date(1970, 1, 1)
