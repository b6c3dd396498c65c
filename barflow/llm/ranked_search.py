"""The best documents for many queries at once, by their terms' rarity and frequency.

Documents are indexed in blocks that hold, for each term of the queries, the
documents with it and its count there. In a block, a document's score can't
exceed the sum of its terms' highest impacts. A query's terms are taken in
pairs, the most common ones together. For a pair, the index also has the highest
joint impact among the documents with both terms, which is often well below the
sum of the two maxima. The bounds of pairs thus add up to less, and more
documents are skipped: only those are looked at that have one of the pairs
without which no document reaches the score needed, and each is dropped as soon
as the rest can't lift it there (MaxScore, Turtle and Flood, 1995).

The score needed comes from ranking a small part of the blocks first.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.word_blocks import squeeze, unsqueeze
from barflow.session import materialize

# Terms are runs of digits, letters and all characters outside ASCII, here in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

# Documents in one block of the index.
BLOCK = 16_384

# Queries that are loaded and ranked in one pass over the documents.
QUERIES_AT_ONCE = 20_000

# One block in so many is ranked first.
SEED = 16


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text, with A-Z lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def index_blocks(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Index the documents for the terms of ``vocabulary``, in rows of up to ``BLOCK`` documents.

    ``keys`` and ``sizes`` (numbers of terms) tell of the documents; ``terms``,
    ``places`` and ``counts`` have an entry for each term and document with it,
    in order of terms. ``filled`` counts the documents with a term, ``total`` all their terms.
    """
    names = ["keys", "sizes", "terms", "places", "counts", "filled", "total"]

    def block(keys: list, sizes: list[int], held: list[int], terms: array, counts: array) -> pa.RecordBatch:
        term, place, count = np.array(terms), np.repeat(np.arange(len(held)), held), np.array(counts)
        order = np.argsort(term, kind="stable")
        entries = [squeeze(column[order]) for column in (term, place, count)]
        row = [keys, squeeze(np.array(sizes)), *entries, sum(n > 0 for n in sizes), sum(sizes)]
        kinds = [pa.list_(pa.int64()), *[pa.binary()] * 4, pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [], [], [], array("q"), array("q")
        for batch in batches:
            for number, value in zip(batch.column(0), batch.column(1)):
                found = terms_of(value.as_py())
                asked = Counter(t for t in found if t in vocabulary)
                for column, entry in zip(own, (number.as_py(), len(found), len(asked))):
                    column.append(entry)
                own[3].extend(map(vocabulary.__getitem__, asked))
                own[4].extend(asked.values())
                if len(own[0]) == BLOCK:
                    yield block(*own)
                    own = [], [], [], array("q"), array("q")
        if own[0]:
            yield block(*own)

    rows = docs.select(F.col(key).cast("bigint"), F.col(text))
    return rows.mapInArrow(run, "keys array<bigint>, sizes binary, terms binary, places binary, counts binary, filled bigint, total bigint")


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms, and for each term its weight and the documents with it."""

    filled: int
    total: int
    weight: np.ndarray
    spread: np.ndarray


def measure(blocks: DataFrame, n_terms: int) -> Corpus:
    """Add up the blocks' counts; only one number for each term of the queries reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread = np.zeros(n_terms, np.int64)
        for batch in batches:
            for value in batch.column(0):
                spread += np.bincount(unsqueeze(value.as_py()), minlength=n_terms)
        term = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(spread[term])], ["term", "n"])

    filled, total = (n or 0 for n in blocks.agg(F.sum("filled"), F.sum("total")).first())
    counted = blocks.select("terms").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    spread = np.zeros(n_terms, np.int64)
    spread[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    weight = [math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in spread.tolist()]
    return Corpus(filled, total, np.array(weight, np.int64), spread)


class Postings:
    """One block of the index with the impact of every term on every document that has it."""

    def __init__(self, row: dict, corpus: Corpus):
        size, count = unsqueeze(row["sizes"]).astype(np.int64), unsqueeze(row["counts"]).astype(np.int64)
        term, self.place = unsqueeze(row["terms"]), unsqueeze(row["places"]).astype(np.int64)
        length = 50 + 50 * size * corpus.filled // max(corpus.total, 1)
        self.impact = corpus.weight[term] * (1_000_000_000 * count // (1000 * count + 20 * length[self.place]))
        self.keys, self.size = row["keys"], len(size)
        self.start = np.searchsorted(term, np.arange(len(corpus.weight) + 1))
        self.joint: dict[tuple[int, ...], int] = {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.start[term], self.start[term + 1]
        return self.place[a:b], self.impact[a:b]

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that one or two terms add to any document's score."""
        if pair not in self.joint:
            lists = [self.of(term) for term in pair]
            best = max((int(impact.max()) for _, impact in lists if len(impact)), default=0)
            if len(pair) == 2:
                _, a, b = np.intersect1d(lists[0][0], lists[1][0], assume_unique=True, return_indices=True)
                best = max(best, int((lists[0][1][a] + lists[1][1][b]).max(initial=0)))
            self.joint[pair] = best
        return self.joint[pair]

    def search(self, pairs: list[tuple[int, ...]], needed: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score at least ``needed`` (1 or more), and their scores."""
        pairs = sorted(pairs, key=self.bound)
        # rest[i]: the most that the pairs before number i add together.
        rest = np.cumsum([0, *map(self.bound, pairs)])
        without = int(np.searchsorted(rest, needed)) - 1
        score = np.zeros(self.size, np.int64)
        for pair in pairs[without:]:
            for place, impact in map(self.of, pair):
                score[place] += impact
        found = np.flatnonzero((score > 0) & (score + rest[without] >= needed))
        score = score[found]
        for i in range(without - 1, -1, -1):
            if not len(found):
                break
            for place, impact in map(self.of, pairs[i]):
                if len(place):
                    at = np.minimum(np.searchsorted(place, found), len(place) - 1)
                    score = score + np.where(place[at] == found, impact[at], 0)
            enough = score + rest[i] >= needed
            found, score = found[enough], score[enough]
        return found, score


def best_of_blocks(blocks: DataFrame, corpus: Corpus, queries: list[list[tuple[int, ...]]], needed: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best documents of all blocks for each query (``query``, ``key``, ``score``, ``rank``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                postings = Postings(batch.slice(i, 1).to_pylist()[0], corpus)
                keys = pa.array(postings.keys, pa.int64())
                order = keys.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
                for number, pairs in enumerate(queries):
                    found, score = postings.search(pairs, int(needed[number]))
                    if len(found):
                        best = np.lexsort((order[found], -score))[:k]
                        columns = [np.full(len(best), number), keys.take(pa.array(found[best])), score[best]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "key", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return blocks.mapInArrow(run, "query bigint, key bigint, score bigint").withColumn("rank", rank).where(F.col("rank") <= k)


def search(docs: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, k: int = 50) -> DataFrame:
    """Return the ``k`` documents with the highest score above 0 for every row of ``queries``.

    Columns: ``query_key``, ``rank`` (from 1), ``key`` (as BIGINT) and
    ``score``; equal scores go by ``key``. A score adds up, over the query's
    distinct terms, a weight for the term's rarity times an impact that grows with its
    frequency and falls with the document's length, all in whole numbers. Queries
    and documents without terms have no results. ``QUERIES_AT_ONCE`` queries are held in memory; more
    of them take further passes over the documents.
    """
    spark = docs.sparkSession
    passes = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    results = []
    for number in range(passes):
        own = queries.where(F.pmod(F.xxhash64(query_key, query_text), F.lit(passes)) == number).select(query_key, query_text).toArrow()
        texts = [set(terms_of(t)) for t in own.column(1).to_pylist()]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
        blocks = materialize(index_blocks(docs, key, text, vocabulary))
        corpus = measure(blocks, len(vocabulary))
        common_first = [sorted((vocabulary[t] for t in found), key=lambda t: (-corpus.spread[t], t)) for found in texts]
        pairs = [[tuple(terms[i : i + 2]) for i in range(0, len(terms), 2)] for terms in common_first]
        needed = np.ones(len(pairs), np.int64)
        some = blocks.where(F.pmod(F.xxhash64("keys"), F.lit(SEED)) == 0)
        for row in best_of_blocks(some, corpus, pairs, needed, k).where(F.col("rank") == k).collect():
            needed[row["query"]] = row["score"]
        best = best_of_blocks(blocks, corpus, pairs, needed, k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(own)), "name": own.column(0)}))
        results.append(best.join(names, "query").select(F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
