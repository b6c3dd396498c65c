"""Near-duplicate vectors found by counting collisions on random lines.

Vectors are projected on many random lines. On each line, a query's window
holds the vectors whose projections lie close to its own; vectors that share
enough windows are compared exactly. Window and count are set so that a pair
at the required cosine is missed with a chance below ``Settings.miss`` (Gan et
al., Locality-sensitive hashing based on dynamic collision counting, 2012).

Large groups are first cut into the cells of several grids, each laid over a
few further lines. Only vectors that share a cell meet, and close ones share
one in some grid, again but for a chance of ``Settings.miss``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.text import mix, runs_of
from barflow.session import materialize


@dataclass(frozen=True)
class Settings:
    """``width`` (half a window) and ``cell`` (a side of a grid's cells) are in deviations, see ``deviation``.
    ``part``: vectors that a piece of work holds as queries, and again as the other side."""

    cosine: float = 0.98
    lines: int = 24
    width: float = 1.5
    cell: float = 5.0
    miss: float = 1e-3
    part: int = 2048
    seed: int = 11

    def deviation(self) -> float:
        """The standard deviation, on a random line, of the difference of two unit vectors at the required cosine."""
        return max(math.sqrt(2 * max(0.0, 1 - self.cosine)), 1e-6)

    def half_window(self) -> float:
        return self.width * self.deviation()

    def grids(self, n: int) -> tuple[int, int]:
        """How many grids to lay over a group of ``n`` vectors, and the lines of each, so that vectors are sent least often.

        More lines make smaller cells, but then close pairs need more grids to share a cell.
        Without lines all vectors share one cell.
        """
        c = self.cell
        together = math.erf(c / math.sqrt(2)) - math.sqrt(2 / math.pi) / c * (1 - math.exp(-c * c / 2))
        # Unrelated vectors differ by a normal of variance 2.
        apart = min(1.0, c * self.deviation() / math.sqrt(4 * math.pi))
        best = (max(1.0, n / self.part), 1, 0)
        for lines in range(1, 25):
            grids = math.ceil(math.log(self.miss) / math.log1p(-(together**lines)))
            best = min(best, (grids * max(1.0, n / self.part * apart**lines), grids, lines))
        return best[1:]

    def least_collisions(self) -> int:
        """The largest count that a pair at the required cosine reaches but for a chance of ``miss``."""
        p, below = math.erf(self.width / math.sqrt(2)), 0.0
        for k in range(self.lines + 1):
            below += math.comb(self.lines, k) * p**k * (1 - p) ** (self.lines - k)
            if below > self.miss:
                return k
        return self.lines


def cells(units: np.ndarray, n: int, settings: Settings) -> np.ndarray:
    """Hashes of the cells that hold each vector, one for every grid over its group of ``n``."""
    grids, lines = settings.grids(n)
    rng = np.random.default_rng(settings.seed + 1)
    at = units @ rng.standard_normal((units.shape[1], grids * lines)) / (settings.cell * settings.deviation())
    at = np.floor(at + rng.random(grids * lines)).astype(np.int64).view(np.uint64).reshape(len(units), grids, lines)
    out = np.zeros((len(units), grids), np.uint64)
    for line in range(lines):
        out = mix(out + at[:, :, line])
    return out.view(np.int64)


def collisions(queries: np.ndarray, others: np.ndarray, half: float) -> np.ndarray:
    """How many lines bring each pair of a query and another vector into one window; arguments are projections."""
    counts = np.zeros((len(queries), len(others)), np.uint8)
    for line in range(queries.shape[1]):
        order = np.argsort(others[:, line])
        placed = others[order, line]
        low = np.searchsorted(placed, queries[:, line] - half)
        high = np.searchsorted(placed, queries[:, line] + half, side="right")
        for q, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
            counts[q, order[a:b]] += 1
    return counts


def compare(left: np.ndarray, right: np.ndarray, same: bool, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two blocks of unit vectors that reach the cosine; of one block with itself, each pair once."""
    lines = np.random.default_rng(settings.seed).standard_normal((left.shape[1], settings.lines))
    a, b = left @ lines, right @ lines
    for at in range(0, len(left), 256):
        near = collisions(a[at : at + 256], b, settings.half_window()) >= settings.least_collisions()
        if same:
            near &= np.arange(len(right)) > np.arange(at, at + len(near))[:, None]
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if len(rows):
            cosines = left[at + rows] @ right[columns].T
            i, j = np.nonzero(near[np.ix_(rows, columns)] & (cosines >= settings.cosine))
            yield at + rows[i], columns[j]


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Numbers of links that suffice to connect what all of them connect."""
    root = list(range(n))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = top(x), top(y)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append(k)
    return kept


def locate(vectors: DataFrame, settings: Settings) -> DataFrame:
    """Add ``cells`` to rows with a vector ``unit`` of length ``size`` from a group of ``n``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema) + ", cells array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.stack([batch.column("size").to_numpy(), batch.column("n").to_numpy()], axis=1)
            for size, n in np.unique(shapes, axis=0).tolist():
                rows = batch.take(pa.array(np.flatnonzero((shapes == (size, n)).all(axis=1))))
                found = cells(matrix(rows.column("unit")), n, settings)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(found), pa.list_(pa.int64()))], [*rows.schema.names, "cells"])

    return vectors.mapInArrow(run, schema)


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def link_cells(located: DataFrame, settings: Settings) -> DataFrame:
    """Compare the distinct vectors that share a cell.

    Returns ``a`` with its number of ``links`` (copies counted, ``b`` null), and
    pairs ``a``, ``b`` that connect what all links connect. A pair counts in
    the first grid that brings it together. Full cells are split into parts
    and the parts paired.
    """
    members = located.select("id", "group", "size", F.posexplode("cells").alias("turn", "cell"))
    members = members.select("id", "turn", F.xxhash64("group", "size", "turn", "cell").alias("cell"))
    shared = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell", F.ceil(F.col("n") / settings.part).alias("parts"))
    placed = members.join(shared, "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    work = F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    placed = placed.select("id", "turn", "part", (F.col("part") == F.col("other")).alias("same"), work.alias("work"))
    placed = placed.join(located.select("id", "copies", "cells", "unit"), "id")
    kind = located.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "work"):
            part, ids, copies = table.column("part").to_numpy(), table.column("id").combine_chunks(), table.column("copies").to_numpy()
            units, places = matrix(table.column("unit").combine_chunks()), matrix(table.column("cells").combine_chunks())
            same, turn = table.column("same")[0].as_py(), table.column("turn")[0].as_py()
            left = np.flatnonzero(part == part.min())
            right = left if same else np.flatnonzero(part != part.min())
            found = [np.zeros((2, 0), np.int64)]
            for i, j in compare(units[left], units[right], same, settings):
                new = ~(places[left[i], :turn] == places[right[j], :turn]).any(axis=1)
                found.append(np.stack([left[i[new]], right[j[new]]]))
            a, b = np.concatenate(found, axis=1)
            if not len(a):
                continue
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            linked, kept = np.flatnonzero(links), spanning_links(a, b, len(ids))
            none = pa.nulls(len(linked), ids.type)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), none, pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[kept])), ids.take(pa.array(b[kept])), pa.nulls(len(kept), pa.int64())], ["a", "b", "links"])

    return placed.repartition("work").sortWithinPartitions("work", "part").mapInArrow(run, f"a {kind}, b {kind}, links bigint")


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label", settings: Settings = Settings()) -> DataFrame:
    """Link vectors of equal ``group`` whose cosine in double precision reaches the limit.

    Returns one row per distinct key: ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest key reachable by links, its own
    included) and ``kept`` (whether that is its own). Vectors that are null,
    zero or hold a null or non-finite component, and rows without a group or
    key, link with nothing; nor do vectors of different lengths. Where a key
    repeats, its smallest row counts. Equal vectors are compared once; only
    counts and the links that connect vectors leave a task.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    # A null component makes the norm null, and a non-finite one makes it infinite or NaN.
    usable = F.col("id").isNotNull() & F.col("group").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    every = vectors.select(F.col(key).alias("id"), F.struct(F.col(group).alias("group"), values.alias("values"), norm.alias("norm")).alias("row"))
    every = every.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    every = materialize(every.withColumn("digest", F.when(usable, F.md5(F.col("values").cast("string")))))

    sound = every.where("digest is not null")
    distinct = materialize(sound.groupBy("group", F.size("values").alias("size"), "digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = distinct.groupBy("group", "size").agg(F.count("*").alias("n"))
    units = sound.select("id", F.transform("values", lambda x: x / F.col("norm")).alias("unit"))
    located = materialize(locate(distinct.drop("digest").join(sizes, ["group", "size"]).join(units, "id"), settings))
    found = materialize(link_cells(located, settings))

    counts = found.where("b is null").groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("b is not null"), "a", "b")
    judged = distinct.join(counts, F.col("id") == F.col("_a"), "left").join(classes, F.col("id") == F.col("node"), "left")
    judged = judged.select("group", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    out = every.select("id", "group", "digest").join(judged, ["group", "digest"], "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
