"""Groups of words that differ by one letter, each led to its most common spelling.

Words are compared in dense tiles. A tile has the code points of two blocks of
words in padded matrices, once aligned at the words' beginnings and once at
their ends. Two words differ by a single edit exactly if their common beginning
and common end together reach the longer word's length less one.

Such an edit leaves the first or the second half of the longer word as it is.
So only words that share a half need to meet: those of a small group in one tile,
together with other groups, and those of a large group in the tiles of all pairs
of its blocks, which are spread over all tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.text import runs_of
from barflow.session import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")

# Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 500_000

# About how many words a block has.
BLOCK = 512


def count_words(docs: DataFrame, key: str, text: str, least_length: int, damage: int | None = None) -> DataFrame:
    """Return ``word`` and ``n``, how often it occurs in all texts, for words of at least ``least_length`` code points.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z
    lower-cased. A null text has none. ``damage`` makes one in so many words of a document lose a
    letter, which gives misspellings to test with: if it divides the CRC-32 of
    ``key:word``, the word loses the letter at that number modulo its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for number, value in zip(batch.column(0), batch.column(1)):
                found = Counter(RUN.findall((value.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                start = zlib.crc32(f"{number.as_py()}:".encode())
                for word, n in found.items():
                    if damage and not (code := zlib.crc32(word.encode(), start)) % damage:
                        at = code % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= least_length:
                        total[word] += n
                if len(total) >= WORDS_AT_ONCE:
                    yield flush()
                    total.clear()
        if total:
            yield flush()

    counted = docs.select(F.col(key), F.col(text)).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, padded at the end and at the beginning."""
    joined = lambda padded: np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, width)
    return joined([w.ljust(width, "\0") for w in words]), joined([w.rjust(width, "\0") for w in words])


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the first on are equal, for every pair of rows."""
    alive, size = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.uint16)
    for x, y in zip(a.T, b.T):
        alive &= x[:, None] == y
        if not alive.any():
            break
        size += alive
    return size


def single_edits(a: list[str], b: list[str], width: int, by_end: bool) -> np.ndarray:
    """Which pairs of words differ by one edit, the longer one having ``width`` letters.

    With ``by_end``, only pairs without a common first half count, as the others meet elsewhere.
    """
    (a_left, a_right), (b_left, b_right) = code_points(a, width), code_points(b, width)
    size_a, size_b = np.fromiter(map(len, a), np.int64, len(a)), np.fromiter(map(len, b), np.int64, len(b))
    left, right = common(a_left, b_left), common(a_right[:, ::-1], b_right[:, ::-1])
    near = (left.astype(np.int64) + right >= width - 1) & (np.maximum(size_a[:, None], size_b) == width)
    # Equal words share all letters from both sides.
    near &= left < width
    return near & (left < width // 2) if by_end else near & (left >= width // 2)


def near_words(words: DataFrame) -> DataFrame:
    """Return ``word``, ``n_near`` (how many words are one edit away) and ``best``, the most common of these as a struct
    ``(rank, word)`` with ``rank`` = -n; ties go to the first in code-point order.

    ``words`` has distinct words of two letters or more, and ``n``. Words without a near one are left out.
    """
    group = ["width", "by_end", "half"]
    sides = []
    for width in (F.length("word"), F.length("word") + 1):
        half = F.floor(width / 2).cast("int")
        sides += [F.struct(width.alias("width"), F.lit(end).alias("by_end"), (F.right if end else F.left)("word", half).alias("half")) for end in (False, True)]
    placed = words.select("word", "n", F.explode(F.array(*sides)).alias("side")).select("word", "n", "side.*")
    sizes = placed.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    tiles = sizes.groupBy("width", "by_end").agg(F.ceil(F.sum(F.when(F.col("blocks") == 1, F.col("size")).otherwise(1)) / BLOCK).alias("tiles"))
    shared = placed.join(sizes.join(tiles, ["width", "by_end"]), group).withColumn("own", F.pmod(F.xxhash64("word"), "blocks"))
    together = F.array(F.xxhash64("width", "by_end", F.pmod(F.xxhash64("half"), "tiles")))
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda k: F.xxhash64(*group, F.least("own", k), F.greatest("own", k)))
    # A block meets itself in the tile that only it is dealt to.
    alone = F.when(F.col("blocks") > 1, F.xxhash64(*group, "own", "own"))
    dealt = shared.select("word", "n", "width", "by_end", "own", alone.alias("alone"), F.explode(F.when(F.col("blocks") == 1, together).otherwise(pairs)).alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "tile"):
            rows = table.to_pandas().sort_values(["n", "word"], ascending=[False, True])
            width, by_end, alone = int(rows["width"].iloc[0]), bool(rows["by_end"].iloc[0]), rows["alone"].iloc[0]
            blocks = [part for _, part in rows.groupby("own")]
            if pd.isna(alone) or alone == rows["tile"].iloc[0]:
                yield meet(rows, rows, width, by_end)
            elif len(blocks) == 2:
                yield meet(*blocks, width, by_end)
                yield meet(*blocks[::-1], width, by_end)

    def meet(a: pd.DataFrame, b: pd.DataFrame, width: int, by_end: bool) -> pa.RecordBatch:
        near = single_edits(a["word"].tolist(), b["word"].tolist(), width, by_end)
        count = near.sum(axis=1)
        best = b.iloc[near.argmax(axis=1)[count > 0]]
        columns = [a["word"][count > 0].tolist(), count[count > 0], -best["n"].to_numpy(), best["word"].tolist()]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n_near", "rank", "near"])

    found = dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "word string, n_near bigint, rank bigint, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", F.col("near").alias("word"))).alias("best"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead every word to its most common spelling.

    ``words`` has distinct words of two letters or more, and ``n``. A word's ``form`` is the most
    common of the words one edit away, if that is at least ``ratio`` (2 or more) times as
    common as the word itself, else null; ties go to the first in code-point
    order. ``root`` is where following the forms ends, which is the word itself
    without a form. Also returns ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    words = materialize(words)
    known = words.join(near_words(words), "word", "left")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    known = materialize(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ))
    # Every round doubles the number of forms that each link follows.
    links = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.join(links.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = materialize(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return known.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
