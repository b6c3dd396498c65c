"""Work on each distinct word once, wherever it occurs in the corpus.

Documents are read in blocks. A block leaves one row with the position of every
word, as numbers into the block's own word list, and that list itself, dealt
out by word over all tasks. There every distinct word meets its other
occurrences, one per block, and is worked on once; the results return to their
blocks, which are put together again by position. A frequent word thus costs
one entry per block, not one per occurrence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.text import runs_of

BLOCK_CHARS = 6_000_000
DOCUMENTS = -1

# Unicode white space; Python's own \s has four control characters more.
SPACES = "\t-\r \x85\xa0  -     　"
SPACED_WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers, which take little room where most are small."""
    return zstandard.ZstdCompressor(level=3).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def word_blocks(docs: DataFrame, key: str, text: str, split: Callable[[str], list[str] | list[bytes]], marked: str | None = None, only: str = "", more: Callable[[list[list], np.ndarray], Iterator[tuple]] | None = None) -> DataFrame:
    """Cut documents into blocks of numbered words.

    Of each block, the row of part -1 has the ``keys`` of its documents, their
    word counts (``sizes``) and the words' numbers (``numbers``). The other
    rows hold the distinct words of one part: ``numbers``, lengths in bytes
    (``sizes``), the words (``words``) and how often documents whose
    ``marked`` column is true hold each (``counts``). ``only`` asks for one of
    the two kinds of rows, "documents" or "words". ``check`` adds up over a block's word rows to the value of
    its first row, so that rows of different readings can't be taken for one block. ``more`` adds rows of its own,
    made from the words of a block's texts and their marks: the columns from ``part`` to ``counts``. ``docs`` should be a stored
    table, so that every reading finds the same rows in the same order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["block", "part", "keys", "sizes", "numbers", "words", "counts", "check"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), *[pa.binary()] * 4, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def block(number: int, keys: list, texts: list[str], marks: list[bool]) -> pa.RecordBatch:
        known: dict[str, int] = {}
        pieces = [split(t) for t in texts]
        found = [[known.setdefault(w, len(known)) for w in words] for words in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        numbers = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        words = [w if isinstance(w, bytes) else w.encode("utf-8", "surrogatepass") for w in known]
        codes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        # Which words there are, and in which order.
        checks = codes * np.arange(1, len(words) + 1) & 0xFFFFFFFF
        documents = [(number, DOCUMENTS, keys, squeeze(sizes), squeeze(numbers), None, None, int(checks.sum()))] if only != "words" else []
        if only == "documents":
            return batch_of(documents)
        counts = np.bincount(numbers[np.repeat(np.array(marks, bool), sizes)], minlength=len(known))
        part = codes % parts
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rows = documents
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            joined = zstandard.ZstdCompressor(level=3).compress(b"".join([words[i] for i in own]))
            rows.append((number, int(part[own[0]]), None, squeeze(lengths[own]), squeeze(own), joined, squeeze(counts[own]) if marked else None, int(checks[own].sum())))
        if more:
            rows += [(number, *row, None) for row in more(pieces, np.array(marks, bool))]
        return batch_of(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        keys, texts, marks, chars = [], [], [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                keys.append(batch.column(0)[i].as_py())
                texts.append(batch.column(1)[i].as_py() or "")
                marks.append(bool(batch.column(2)[i].as_py()))
                chars += len(texts[-1])
                if chars >= BLOCK_CHARS:
                    yield block(number, keys, texts, marks)
                    number, keys, texts, marks, chars = number + 1, [], [], [], 0
        if keys:
            yield block(number, keys, texts, marks)

    rows = docs.select(F.col(key).cast("bigint"), F.col(text), (F.col(marked) if marked else F.lit(False)).alias("_marked"))
    return rows.mapInArrow(run, "block bigint, part int, keys array<bigint>, sizes binary, numbers binary, words binary, counts binary, check bigint")


def words_of(row: dict) -> list[bytes]:
    """The words of a row of ``word_blocks``."""
    joined, ends = zstandard.ZstdDecompressor().decompress(row["words"]), np.cumsum(unsqueeze(row["sizes"]))
    return [joined[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def by_block(rows: DataFrame, finish: Callable[[dict, Iterator[dict]], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring each block's rows together and call ``finish`` with its documents and its word rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "block"):
            found = (row for batch in table.to_batches() for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
            yield finish(next(found), found)

    return rows.repartition("block").sortWithinPartitions("block", "part").mapInArrow(run, schema)
