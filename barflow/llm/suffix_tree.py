"""A language model on a probabilistic suffix tree, and scores of whole texts.

Texts are spelled in bytes, with one space between words and a closing symbol.
The tree keeps those contexts (the preceding symbols of the text, up to
``depth`` and across words) after which the next symbol is distributed clearly
differently than after the context without its oldest symbol. A symbol's
probability is that of the longest kept context, smoothed by the next shorter
one.

A symbol and its context make one 64-bit code: the symbol in the highest byte,
then the context from its latest symbol to its oldest. Each block of texts
counts its distinct codes and deals them out by their latest three context
symbols. All longer contexts with the same three meet in one task, which grows
that branch of the tree and judges with it the codes of every block. Only the
contexts of up to two symbols, few in any corpus, are known to all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.word_blocks import DOCUMENTS, by_block, squeeze, unsqueeze, word_blocks, words_of
from barflow.session import materialize

# Splitting leaves no white space in words, so these bytes are free. The start of a text is a context but never a next symbol.
TEXT_START, TEXT_END = b"\n", b"\t"
NEXT_SYMBOLS = 256

# Context symbols that all tasks know.
SHARED = 2

# Codes that a task gathers before it adds up equal ones.
CODES_AT_ONCE = 4_000_000

# Symbols of a block's texts that are scored together.
SYMBOLS_AT_ONCE = 500_000


@dataclass(frozen=True)
class Settings:
    """``depth``: the longest context, from 3 to 7 symbols.
    ``divergence``: least gain in nats over the shorter context, for all its occurrences together.
    ``smoothing``: weight of the shorter context, in occurrences."""

    depth: int = 6
    divergence: float = 12.0
    smoothing: float = 4.0


def split(text: str) -> list[bytes]:
    """Words between spaces and 0x09-0x0D, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def spell(lines: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of every symbol of the texts, given as words joined by spaces, and the number of its text."""
    data = np.frombuffer(b"".join([TEXT_START + line + TEXT_END for line in lines]), np.uint8)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines)) + 2
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # Read backwards from a symbol, eight bytes are the symbol and its context.
    backwards = np.concatenate([data[::-1], np.zeros(8, np.uint8)])
    code = np.ndarray(len(data), ">u8", backwards, strides=(1,))[::-1].astype(np.uint64)
    code &= ~np.uint64((1 << 8 * (7 - depth)) - 1)
    for k in range(1, depth):
        # Nothing stands before the start of a text.
        near = (starts + k)[starts + k < ends]
        code[near] &= ~np.uint64((1 << (56 - 8 * k)) - 1)
    symbols = np.ones(len(data), bool)
    symbols[starts] = False
    return code[symbols], np.repeat(np.arange(len(lines), dtype=np.int32), lengths - 1)


def add_equal(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of ``n`` for each."""
    if not len(code):
        return code, n
    order = np.argsort(code, kind="stable")
    code = code[order]
    new = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    return code[new], np.add.reduceat(n[order], new)


@dataclass(frozen=True)
class Level:
    """Distinct symbols after contexts of one size: codes in order, the symbol's share after its context, and its probability."""

    code: np.ndarray
    share: np.ndarray
    p: np.ndarray


def grow(code: np.ndarray, n: np.ndarray, above: Level | None, sizes: range, settings: Settings) -> Level:
    """Grow contexts of the given sizes below ``above`` and return the last level.

    ``code`` is distinct and in order, ``n`` counts the training texts. All
    codes that share a context of these sizes must be given.
    """
    for size in sizes:
        own, count = add_equal(code >> np.uint64(56 - 8 * size), n)
        context, at = np.unique(own & np.uint64((1 << 8 * size) - 1), return_inverse=True)
        total = np.bincount(at, weights=count, minlength=len(context))[at]
        share = count / np.maximum(total, 1)
        if above is None:
            p, kept = np.full(len(own), 1 / NEXT_SYMBOLS), np.ones(len(own), bool)
        else:
            parent = np.searchsorted(above.code, own >> np.uint64(8))
            p, seen = above.p[parent], count > 0
            gain = np.zeros(len(own))
            gain[seen] = count[seen] * np.log(share[seen] / above.share[parent][seen])
            kept = (np.bincount(at, weights=gain, minlength=len(context)) >= settings.divergence)[at]
        above = Level(own, share, np.where(kept, (count + settings.smoothing * p) / (total + settings.smoothing), p))
    return above


def squeeze_codes(code: np.ndarray) -> bytes:
    """Compress codes in order by their differences."""
    steps = np.diff(code, prepend=np.uint64(0)).astype("<u8")
    return zstandard.ZstdCompressor(level=3).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueeze_codes(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
    return np.cumsum(steps, dtype=np.uint64)


def by_part(code: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that distinct codes in order go to, by their latest three context symbols, and the codes' order by part."""
    latest = code << np.uint64(8) >> np.uint64(40)
    part = ((latest * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.uint32)
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    return part[order], order


def count_codes(texts: list[list[bytes]], marks: np.ndarray, parts: int, depth: int) -> Iterator[tuple]:
    """Rows for ``word_blocks``: the distinct codes of some texts (``words``) and their number in marked texts (``counts``).

    Their parts are numbered from -2 downwards.
    """
    spelt, text = spell([b" ".join(words) for words in texts], depth)
    marked = marks[text]
    # With counts, numpy sorts, which is much faster here than its other way.
    counted = [np.unique(spelt[some], return_counts=True) for some in (marked, ~marked)]
    code, n = add_equal(np.concatenate([c for c, _ in counted]), np.concatenate([counted[0][1], np.zeros(len(counted[1][0]), np.int64)]))
    part, order = by_part(code, parts)
    first = np.flatnonzero(np.diff(part)) + 1
    for own, number in zip(np.split(order, first), part[[0, *first]].tolist()):
        yield -2 - number, None, None, None, squeeze_codes(code[own]), squeeze(n[own])


# Probabilities travel as whole multiples of this power of ten, in three bytes.
STEP = -1 / (1 << 19)


def squeeze_scores(p: np.ndarray) -> bytes:
    """Compress the probabilities of codes; neighbours often have the same."""
    steps = np.minimum(np.round(np.log10(p) / STEP), (1 << 24) - 1).astype("<u4")
    return zstandard.ZstdCompressor(level=3).compress(steps.view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes())


def unsqueeze_scores(data: bytes) -> np.ndarray:
    """The log10 of the probabilities."""
    low = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(3, -1).astype(np.int64)
    return (low[0] | low[1] << 8 | low[2] << 16) * STEP


def squeeze_totals(n: np.ndarray) -> bytes:
    """Compress 64-bit counts, most of which are small."""
    return zstandard.ZstdCompressor(level=3).compress(n.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueeze_totals(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from batch.slice(i, 1).to_pylist()


def count_words(blocks: DataFrame) -> DataFrame:
    """How many words the marked documents hold (``n``) and how many distinct ones (``v``), in one row for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = 0, set()
        for row in word_rows(batches):
            counts = unsqueeze(row["counts"])
            total += int(counts.sum(dtype=np.int64))
            known.update(word for word, n in zip(words_of(row), counts.tolist()) if n)
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([len(known)])], ["n", "v"])

    return blocks.where("part >= 0").repartition("part").mapInArrow(run, "n bigint, v bigint")


def shared_level(blocks: DataFrame, settings: Settings) -> Level:
    """The contexts of up to ``SHARED`` symbols, counted over all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for row in word_rows(batches):
            short = unsqueeze_codes(row["words"]) >> np.uint64(56 - 8 * SHARED)
            some = add_equal(short, unsqueeze(row["counts"]).astype(np.int64))
            code, n = add_equal(np.concatenate([code, some[0]]), np.concatenate([n, some[1]]))
        yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(n)], ["code", "n"])

    counts = blocks.where(F.col("part") < DOCUMENTS).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code, n = add_equal(counts.column("code").to_numpy().astype(np.uint64) << np.uint64(56 - 8 * SHARED), counts.column("n").to_numpy())
    return grow(code, n, None, range(SHARED + 1), settings)


def judge_codes(blocks: DataFrame, shared: Level, settings: Settings) -> DataFrame:
    """For every block and part, the probabilities of its codes in order (``counts``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting, size = [], [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            schema = batch.schema
            for row in word_rows([batch]):
                rows.append(row)
                waiting.append((unsqueeze_codes(row["words"]), unsqueeze(row["counts"]).astype(np.int64)))
                row["counts"], size = None, size + len(waiting[-1][0])
                if size >= CODES_AT_ONCE:
                    waiting, size = [add_equal(*map(np.concatenate, zip(*waiting)))], 0
        code, n = add_equal(*map(np.concatenate, zip(*waiting)))
        if not rows:
            return
        p = grow(code, n, shared, range(SHARED + 1, settings.depth + 1), settings).p
        for row in rows:
            found = p[np.searchsorted(code, unsqueeze_codes(row["words"]))]
            row["part"], row["words"], row["counts"] = -row["part"] + (1 << 30), None, squeeze_scores(found)
            yield pa.RecordBatch.from_pylist([row], schema)

    return blocks.where(F.col("part") < DOCUMENTS).repartition("part").mapInArrow(run, blocks.schema)


def score(docs: DataFrame, key: str, text: str, training: str, settings: Settings = Settings()) -> DataFrame:
    """Score every text by a model learned from the rows whose boolean column ``training`` is true.

    Returns ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10, single tokens with
    one added to every count) and ``score`` (log10, by the suffix tree). A null
    or empty text is an end alone. Null and repeated keys keep their own rows; keys are whole numbers.
    Without training rows every symbol is equally likely.
    """
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes_of = lambda texts, marks: count_codes(texts, marks, n_parts, settings.depth)
    blocks = materialize(word_blocks(docs, key, text, split, training, more=codes_of))
    texts = docs.where(F.col(training)).count()
    n, v = count_words(blocks).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    n, v = n + texts, v + (texts > 0)
    level, end_base = math.log10(n + v + 1), math.log10(texts + 1)

    def total_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place, counts = [], {}, []
        for batch in batches:
            schema = batch.schema
            for row in word_rows([batch]):
                for word, c in zip(words_of(row), unsqueeze(row["counts"]).tolist()):
                    at = place.setdefault(word, len(place))
                    if at == len(counts):
                        counts.append(0)
                    counts[at] += c
                rows.append(row)
        total = np.array(counts, np.int64)
        for row in rows:
            at = np.fromiter(map(place.__getitem__, words_of(row)), np.int64)
            row["counts"] = squeeze_totals(total[at])
            yield pa.RecordBatch.from_pylist([row], schema)

    def add_up(documents: dict, parts: Iterator[dict]) -> pa.RecordBatch:
        numbers, sizes = unsqueeze(documents["numbers"]), unsqueeze(documents["sizes"]).astype(np.int64)
        size = int(numbers.max()) + 1 if len(numbers) else 0
        seen, words, judged = np.zeros(size), np.full(size, b"", object), []
        for row in parts:
            if row["numbers"] is None:
                # They come in order of parts, as they were counted.
                judged.append(unsqueeze_scores(row["counts"]))
                continue
            number = unsqueeze(row["numbers"])
            seen[number] = unsqueeze_totals(row["counts"])
            words[number] = words_of(row)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        per_text = lambda values: np.bincount(doc, weights=values[numbers], minlength=len(sizes))
        known = per_text((seen > 0).astype(float)).astype(np.int64) + (texts > 0)
        base = per_text(np.log10(seen + 1)) + end_base - (sizes + 1) * level
        ends = np.cumsum(sizes)
        spelt, line = spell([b" ".join(words[numbers[a:b]]) for a, b in zip(ends - sizes, ends)], settings.depth)
        code = np.unique(spelt, return_counts=True)[0]
        p, total = np.zeros(len(code)), np.zeros(len(sizes))
        p[by_part(code, n_parts)[1]] = np.concatenate(judged)
        for at in range(0, len(spelt), SYMBOLS_AT_ONCE):
            # Sorted symbols are looked up much faster.
            order = at + np.argsort(spelt[at : at + SYMBOLS_AT_ONCE])
            total += np.bincount(line[order], weights=p[np.searchsorted(code, spelt[order])], minlength=len(sizes))
        columns = [documents["keys"], sizes + 1, known, np.full(len(sizes), n), base, total]
        kinds = [pa.int64()] * 4 + [pa.float64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    counted = blocks.where("part >= 0").repartition("part").mapInArrow(total_words, blocks.schema)
    judged = judge_codes(blocks, shared_level(blocks, settings), settings)
    return by_block(blocks.where(F.col("part") == DOCUMENTS).union(counted).union(judged), add_up, f"`{key}` bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
