"""Packing tokenised documents into sequences of a fixed length.

Pieces are first placed best-fit, longest first. A local search then exchanges
one piece for one, two for one, or moves one, always from an emptier to a
fuller sequence, so that the sum of squared fills grows and sequences run empty.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from barflow.session import materialize

END = 1
# Pieces packed by one task; each group wastes less than one sequence.
GROUP = 100_000
CACHED_WORDS = 1_000_000


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins words across a space, remembering each word's ids.

    ``ids`` returns little-endian 32-bit ids as bytes. Plain Latin words go
    straight to the tokenizer's model; all others through the whole tokenizer.
    """

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0x21, 0x100)}
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        if word.isprintable() and max(word) < "Ā":
            out = b""
            for part in self.PARTS.findall(word.lower()):
                found = self.parts.get(part)
                if found is None:
                    tokens = self.model.tokenize(part.translate(self.letters))
                    found = self.parts[part] = np.array([t.id for t in tokens], "<u4").tobytes()
                out += found
        else:
            out = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self.words[word] = out
        return out

    def ids(self, text: str) -> bytes:
        if len(self.words) + len(self.parts) > CACHED_WORDS:
            self.words, self.parts = {"": b""}, {}
        known = self.words
        return b"".join([known[w] if w in known else self.word(w) for w in text.replace("\n", " ").split(" ")])


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, so that its memory of words serves all tasks."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, key: str, text: str, definition: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with id 1, and cut those longer than ``capacity``.

    ``definition`` is the tokenizer's JSON. Returns ``key``, ``piece`` (from
    0), ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` and, if asked for, ``ids``. A null or empty text is a single
    end id. Null and repeated keys are kept as they are.
    """
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition)
        for batch in batches:
            source, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = encoder.ids(value.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    source.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), *([np.frombuffer(part, "<u4").astype(np.int32)] if with_ids else [])))
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if columns:
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], names)

    names = [key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(key, text).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Place items, longest first, into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[bin_].append(item)
        else:
            room, bin_ = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(bin_)
            rooms |= 1 << (room - size)
    return bins


def improving_exchange(full: list[int], low: list[int], room: int, sizes: list[int]) -> tuple[list[int], list[int]] | None:
    """Items to take out of the fuller bin and to put in from the emptier one, so that it gains as much as its room allows."""
    best, chosen = 0, None
    ones = [([], 0), *(([i], sizes[i]) for i in full)]
    twos = [([i, j], sizes[i] + sizes[j]) for n, i in enumerate(full) for j in full[:n]]
    low_ones = [([i], sizes[i]) for i in low]
    low_twos = [([i, j], sizes[i] + sizes[j]) for n, i in enumerate(low) for j in low[:n]]
    for outs, ins in ((ones, low_ones), (twos, low_ones), (ones[1:], low_twos)):
        ins = sorted(ins, key=lambda x: x[1])
        values = np.array([v for _, v in ins])
        for out, given in outs:
            at = int(np.searchsorted(values, given + room, side="right")) - 1
            if at >= 0 and values[at] - given > best:
                best, chosen = int(values[at]) - given, (out, ins[at][0])
                if best == room:
                    return chosen
    return chosen


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Shift items from the emptiest bin into fuller ones until it is gone; stop when the fewest possible bins remain or nothing gains."""
    sizes = lengths.tolist()
    fills = [sum(sizes[i] for i in b) for b in bins]
    fewest = -(-sum(fills) // capacity)
    alive = sorted(range(len(bins)), key=fills.__getitem__)
    while len(alive) > fewest:
        low, gained = alive[0], False
        for full in reversed(alive[1:]):
            if fills[full] == capacity or fills[full] < fills[low]:
                continue
            change = improving_exchange(bins[full], bins[low], capacity - fills[full], sizes)
            if change:
                out, into = change
                bins[full] = [i for i in bins[full] if i not in out] + into
                bins[low] = [i for i in bins[low] if i not in into] + out
                moved = sum(sizes[i] for i in into) - sum(sizes[i] for i in out)
                fills[full], fills[low], gained = fills[full] + moved, fills[low] - moved, True
                if not bins[low]:
                    break
        if not gained:
            break
        alive = sorted((b for b in alive if bins[b]), key=fills.__getitem__)
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Offsets within a sequence have no gaps. Pieces are dealt at random into
    groups of about ``GROUP``, packed one per task. All rows and columns are
    kept; pieces of length 0 or null get a place of no size.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    groups, names = max(1, round(pieces.count() / GROUP)), pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows[length].fillna(0).to_numpy(np.int64)
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        order = np.fromiter((i for b in bins for i in b), np.int64, len(lengths))
        counts = np.array([len(b) for b in bins])
        before = np.cumsum(lengths[order]) - lengths[order]
        firsts = np.cumsum(counts) - counts
        rows = rows.iloc[order].copy()
        rows["sequence_id"] = (key[0] << 32) + np.repeat(np.arange(len(bins)), counts)
        rows["offset"] = before - np.repeat(before[firsts], counts)
        return rows

    # Rows are dealt by their place in the stored table, so that equal ones spread too. Numbers stand for
    # names meanwhile, which thus can't clash.
    numbered = [F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(pieces.columns)]
    dealt = pieces.select(*numbered, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInPandas(lambda key, rows: run(key, rows.drop(columns="group").set_axis(names, axis=1)), schema)
