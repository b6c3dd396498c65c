"""Reproducible shuffling of rows into shards by a Feistel permutation of row numbers.

A row's place follows from its global row number, the number of rows and the
seed alone, so any process can compute where a row went, or which row lies in a
slot, without a lookup table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.text import mix
from barflow.session import materialize

ROUNDS = 6


def _round_key(values: np.ndarray, seed: int, step: int, size: int) -> np.ndarray:
    key = np.uint64((seed * ROUNDS + step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(values.astype(np.uint64) ^ key) % np.uint64(size)).astype(np.int64)


def _sides(n_rows: int) -> tuple[int, int]:
    left = max(1, math.isqrt(max(0, n_rows - 1)) + 1)
    return left, max(1, -(-n_rows // left))


def permute(rows: np.ndarray, n_rows: int, seed: int = 0) -> np.ndarray:
    """Map row numbers in [0, n_rows) one-to-one onto [0, n_rows).

    The Feistel network permutes a rectangle just larger than ``n_rows``;
    numbers that land outside the range walk on along their cycle.
    """
    a, b = _sides(n_rows)
    out = np.array(rows, np.int64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] // b, out[walking] % b
        for step in range(ROUNDS):
            if step % 2:
                right = (right + _round_key(left, seed, step, b)) % b
            else:
                left = (left + _round_key(right, seed, step, a)) % a
        out[walking] = left * b + right
        walking = walking[out[walking] >= n_rows]
    return out


def row_at(places: np.ndarray, n_rows: int, seed: int = 0) -> np.ndarray:
    """The inverse of :func:`permute`: which row went to each place."""
    a, b = _sides(n_rows)
    out = np.array(places, np.int64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] // b, out[walking] % b
        for step in reversed(range(ROUNDS)):
            if step % 2:
                right = (right - _round_key(left, seed, step, b)) % b
            else:
                left = (left - _round_key(right, seed, step, a)) % a
        out[walking] = left * b + right
        walking = walking[out[walking] >= n_rows]
    return out


def number_rows(df: DataFrame, order_by: list[str]) -> tuple[DataFrame, int]:
    """Number all rows from 0 in the order of ``order_by``; returns them as structs ``row`` beside ``number``, and their count.

    Nulls sort first. Ties are ordered by a hash of the whole row, so only
    identical rows can swap numbers. The rows are dealt out by range and
    stored once; only one count per partition reaches the driver.
    """
    # The row stands in a column of its own, so that no other name can clash with its columns. Rows equal
    # in everything else are spread by their place in the input, so one repeated row can't fill a task.
    keys = [*[F.col(f"row.`{c}`") for c in order_by], "hash", "spread"]
    placed = (
        df.select(F.struct(*df.columns).alias("row"), F.xxhash64(*df.columns).alias("hash"), F.monotonically_increasing_id().alias("spread"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("row", F.monotonically_increasing_id().alias("place"))
    )
    placed = materialize(placed)
    part = F.shiftright("place", 33)
    counts = sorted((r[0], r[1]) for r in placed.groupBy(part.alias("part")).count().collect())
    starts, total = {}, 0
    for p, n in counts:
        starts[p] = total - (p << 33)
        total += n
    shift = placed.sparkSession.createDataFrame([*starts.items()] or [(0, 0)], "part int, shift bigint")
    # One row per partition of the range exchange: small whatever the data's size.
    numbered = placed.withColumn("part", part.cast("int")).join(F.broadcast(shift), "part")
    return numbered.select("row", (F.col("place") + F.col("shift")).alias("number")), total


def shuffle_into_shards(df: DataFrame, order_by: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row of ``df``.

    Shards differ by at most one row and their slots run from 0 without gaps.
    The result depends on the rows, ``order_by``, ``n_shards`` and ``seed``,
    not on partitioning. All rows are kept, with nulls and repeats; an empty
    table gives an empty result. Columns of ``df`` with the three added names
    are replaced.
    """
    df = df.drop("row_number", "shard", "slot")
    numbered, total = number_rows(df, order_by)

    @F.pandas_udf("bigint")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), total, seed))

    at = F.col("at")
    placed = numbered.select("row", "number", place("number").alias("at"))
    return placed.select("row.*", F.col("number").alias("row_number"), (at % n_shards).cast("int").alias("shard"), F.floor(at / n_shards).cast("bigint").alias("slot"))
