"""Near-duplicate documents by Order MinHash over five-word windows.

A sketch takes the few windows of a text with the smallest hash values, each
window labelled with its occurrence number, and keeps them in text order. Two
texts share a sketch only if these windows agree and come in the same order,
which makes the search sensitive to edits and moves alike (Marcais et al.,
Locality-sensitive hashing for the edit distance, 2019). Texts that share
sketches are aligned; their similarity is the number of windows matched in
order, divided by the number of windows in either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.text import Slice, mix, runs_of, salts, slices
from barflow.session import materialize

# Members of a sketch that are compared in one piece of work; larger groups are split and their parts paired.
PART = 500


@dataclass(frozen=True)
class Settings:
    """With 12 sketches of 3 windows, texts of similarity 0.8 share one with probability 0.9998."""

    similarity: float = 0.8
    window: int = 5
    sketches: int = 12
    minima: int = 3


def windows_of(part: Slice, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word windows of a slice and, per text, where its windows begin.

    A text with fewer words than a window has a single one, of all its words.
    """
    words = part.words()
    counts = np.diff(part.first_word)
    sizes = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(part.n), sizes)
    at = part.first_word[text] + np.arange(bounds[-1]) - bounds[text]
    hashes = np.zeros(len(at), np.uint64)
    for k in range(window):
        inside = at + k < part.first_word[text + 1]
        hashes = mix(hashes + np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(1))) if len(at) else hashes
    return hashes, bounds


def occurrences(keys: np.ndarray) -> np.ndarray:
    """How many equal keys came before each key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    return out


def sketch(labelled: np.ndarray, settings: Settings) -> np.ndarray:
    """One 64-bit key per sketch of a text with at least one window."""
    numbers = np.arange(1, settings.sketches + 1, dtype=np.uint64)
    values = np.multiply.outer(mix(numbers) | np.uint64(1), labelled) + mix(numbers + np.uint64(1 << 32))[:, None]
    k = min(settings.minima, len(labelled))
    least = np.argpartition(values, k - 1, axis=1)[:, :k] if k < len(labelled) else np.broadcast_to(np.arange(k), (settings.sketches, k))
    keys = mix(numbers)
    for at in np.sort(least, axis=1).T:
        keys = mix(keys * np.uint64(31) + labelled[at])
    return keys


def sketch_texts(docs: DataFrame, key: str, text: str, settings: Settings) -> DataFrame:
    """Per row: the key, a digest of the whole text, its sketches, and its windows as little-endian 32-bit hashes."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, part in slices(batch.column(2)):
                hashes, bounds = windows_of(part, settings.window)
                text_of = np.repeat(np.arange(part.n), np.diff(bounds))
                labelled = mix(hashes + mix(occurrences(hashes ^ salts(text_of)).astype(np.uint64)))
                short = hashes.astype(np.uint32)
                found = [(sketch(labelled[a:b], settings).view(np.int64) if b > a else [], short[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                here = batch.slice(row, part.n)
                yield pa.RecordBatch.from_arrays(
                    [here.column(0), here.column(1), pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.binary())],
                    ["id", "digest", "sketches", "windows"],
                )
                row += part.n

    rows = docs.select(F.col(key).alias("id"), F.md5(text).alias("digest"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, digest string, sketches array<bigint>, windows binary")


def ordered_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Windows of two texts matched in order, over the windows in either; exact from ``least`` upwards, else 0.

    Windows that the other text lacks can't match and are left out, as are
    equal ends. What remains is aligned row by row inside the band that every
    alignment reaching ``least`` must stay in.
    """
    total = len(a) + len(b)
    need = int(np.ceil(least * total / (1 + least) - 1e-9))
    x, y = np.flatnonzero(np.isin(a, b)), np.flatnonzero(np.isin(b, a))
    if min(len(x), len(y)) < need:
        return 0.0
    u, v = a[x], b[y]
    short = min(len(u), len(v))
    differs = np.flatnonzero(u[:short] != v[:short])
    head = int(differs[0]) if len(differs) else short
    u, v = u[head:], v[head:]
    short = min(len(u), len(v))
    differs = np.flatnonzero(u[::-1][:short] != v[::-1][:short])
    tail = int(differs[0]) if len(differs) else short
    u, v = u[: len(u) - tail], v[: len(v) - tail]
    matched = head + tail + (banded_matches(u, v, len(x) + len(y) - 2 * need) if len(u) and len(v) else 0)
    return matched / (total - matched) if matched >= need else 0.0


def banded_matches(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The longest common subsequence among alignments that shift by at most ``band`` positions."""
    row = np.zeros(len(b) + 1, np.int32)
    for i, value in enumerate(a):
        lo, hi = max(0, i - band), min(len(b), i + band + 1)
        if lo >= hi:
            continue
        now = np.maximum(row[lo + 1 : hi + 1], row[lo:hi] + (b[lo:hi] == value))
        row[lo + 1 : hi + 1] = np.maximum.accumulate(np.maximum(now, row[lo]))
        row[hi + 1 : hi + 2] = np.maximum(row[hi + 1 : hi + 2], row[hi])
    return int(row.max())


def link_group(ids: list, parts: np.ndarray, turn: int, sketches: np.ndarray, windows: list[np.ndarray], settings: Settings) -> Iterator[tuple]:
    """Links that connect the similar texts of one piece of work.

    With members of two parts, only pairs across them are compared. A pair is
    left to the first sketch that its texts share, and skipped once they are
    connected.
    """
    sizes = np.array([len(w) for w in windows])
    joined, starts = np.concatenate(windows), np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(ids))
    across = parts.min() != parts.max()
    for p in range(len(ids) - 1):
        same = sketches[p + 1 :] == sketches[p]
        far = (group[p + 1 :] != group[p]) & (same.argmax(axis=1) == turn)
        far &= (np.minimum(sizes[p + 1 :], sizes[p]) >= settings.similarity * np.maximum(sizes[p + 1 :], sizes[p]))
        if across:
            far &= parts[p + 1 :] != parts[p]
        others = p + 1 + np.flatnonzero(far)
        if not len(others):
            continue
        own = np.sort(windows[p])
        at = np.repeat(starts[others] - np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), sizes[others]) + np.arange(sizes[others].sum())
        theirs = joined[at]
        shared = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        counts = np.add.reduceat(shared, np.concatenate([[0], np.cumsum(sizes[others])[:-1]]), dtype=np.int64)
        need = settings.similarity * (sizes[p] + sizes[others]) / (1 + settings.similarity)
        for q in others[counts >= need - 1e-9]:
            if group[q] != group[p] and ordered_similarity(windows[p], windows[q], settings.similarity):
                group[group == group[q]] = group[p]
                yield ids[p], ids[q]


def link_members(members: DataFrame, sketched: DataFrame, settings: Settings) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar texts among those that share a sketch.

    ``members`` has a row (``id``, ``digest``, ``turn``, ``sketch``) for each
    text and sketch. Texts and their windows are sent to each group of members once;
    pairs are formed inside the tasks and only links leave them.
    """
    groups = members.groupBy("sketch", "turn").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum")).where("n > 1")
    # Copies share many sketches; of groups with the same members the first does.
    groups = groups.groupBy("n", "sum").agg(F.min(F.struct("turn", "sketch")).alias("first")).select("first.sketch", F.ceil(F.col("n") / PART).alias("parts"))
    placed = members.join(groups, "sketch").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    work = F.xxhash64("sketch", F.least("part", "other"), F.greatest("part", "other"))
    work = placed.select("id", "digest", "turn", "part", work.alias("work"))
    work = work.join(sketched.select("id", "digest", "sketches", "windows"), ["id", "digest"]).drop("digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, "work"):
            ids = rows.column("id").to_pylist()
            sketches = np.array(rows.column("sketches").to_pylist(), np.int64)
            windows = [np.frombuffer(w.as_py(), np.uint32) for w in rows.column("windows")]
            found = list(link_group(ids, rows.column("part").to_numpy(), rows.column("turn")[0].as_py(), sketches, windows, settings))
            if found:
                kind = rows.schema.field("id").type
                yield pa.RecordBatch.from_arrays([pa.array(side, kind) for side in zip(*found)], ["a", "b"])

    kind = sketched.schema["id"].dataType.simpleString()
    return work.repartition("work").sortWithinPartitions("work", "id").mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Return one row per document: ``key``, ``class_id`` (smallest key of its class) and ``kept`` (true for one row of each class).

    Equal texts form one class whatever they hold, empty ones included; other
    texts are linked by their aligned similarity, and classes are what links
    connect. Copies are compared once. A null text or key is in no class: its
    ``class_id`` is its key and it is kept. Rows that repeat a key share a
    class, and each carries the same decision.
    """
    sketched = materialize(sketch_texts(docs, key, text, settings))
    known = sketched.where("id is not null and digest is not null")
    # The windows take most room; only those of texts that share a sketch are sent on.
    first = materialize(known.groupBy("digest").agg(F.min("id").alias("first"), F.min_by("sketches", "id").alias("sketches")))
    members = first.select(F.col("first").alias("id"), "digest", F.posexplode("sketches").alias("turn", "sketch"))
    links = link_members(members, sketched, settings)

    # Rows that repeat a key tie its texts together.
    same_key = known.select("id", "digest").join(first.select("digest", "first"), "digest").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    classes = connected_components(links.union(same_key), "a", "b")
    out = sketched.select("id").join(classes, F.col("id") == F.col("node"), "left")
    class_id = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), class_id.alias("class_id"), F.coalesce(F.col("id") == class_id, F.lit(True)).alias("kept"))
