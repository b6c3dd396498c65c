"""Whole-batch text measurements on Arrow strings, vectorised over UTF-8 bytes.

Words are maximal runs of bytes other than space and 0x09-0x0D. Texts are cut
into slices of about ``SLICE_BYTES`` so that memory stays bounded whatever the
Arrow batch holds; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# A random odd base: texts hash to sum(byte * BASE**position) modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def flags(characters: str) -> np.ndarray:
    """A 256-entry table that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def salts(numbers: np.ndarray) -> np.ndarray:
    """Scrambled numbers of texts, combined with word hashes to keep texts apart."""
    return mix(numbers.astype(np.uint64) + np.uint64(0xD1B54A32D192ED03))


class Slice:
    """Bytes of consecutive texts with the positions and hashes of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.n = len(offsets) - 1
        powers = np.full(len(data) + 1, BASE, np.uint64)
        powers[0] = 1
        inverse = np.full(len(data) + 1, BASE_INVERSE, np.uint64)
        inverse[0] = 1
        self._inverse = np.cumprod(inverse, dtype=np.uint64)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers, dtype=np.uint64)[:-1], out=self._prefix[1:])
        self.inside = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], self.inside[:-1]]) if len(data) else self.inside
        after = np.concatenate([self.inside[1:], [False]]) if len(data) else self.inside
        self.starts = np.flatnonzero(self.inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(self.inside & (~after | edge[1:])) + 1
        self.first_word = np.searchsorted(self.starts, offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal ranges hash alike wherever they lie."""
        return mix((self._prefix[ends] - self._prefix[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return np.diff(total[self.offsets])


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Slice]]:
    """Yield the number of the first text and the texts of each slice; null counts as empty."""
    for chunk_start, chunk in chunks(texts):
        offsets = np.frombuffer(chunk.buffers()[1], np.int64, len(chunk) + 1, chunk.offset * 8)
        values = chunk.buffers()[2]
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            to = min(to, len(chunk))
            yield chunk_start + at, Slice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    start = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        yield start, chunk.cast(pa.large_string()).fill_null("")
        start += len(chunk)


def repeated(keys: np.ndarray, sizes: bool = False) -> np.ndarray:
    """For each key, whether an equal key came earlier; with ``sizes``, how often the key occurs."""
    if not len(keys):
        return np.zeros(0, np.int64 if sizes else bool)
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    if not sizes:
        out = np.empty(len(keys), bool)
        out[order] = ~new
        return out
    starts = np.flatnonzero(new)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(np.diff(np.append(starts, len(keys))), np.diff(np.append(starts, len(keys))))
    return out


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, across batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if waiting and waiting[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)
