"""Ranked search, spelling variants and fingerprints, held against plain loops over small made-up texts."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barflow.llm import fingerprints, ranked_search, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_ranking(texts, query, k):
    counts = [Counter(t.translate(LOWER) for t in TERM.findall(text or "")) for text in texts]
    sizes = [sum(c.values()) for c in counts]
    filled, total = sum(n > 0 for n in sizes), sum(sizes)
    scores = []
    for i, (c, n) in enumerate(zip(counts, sizes)):
        length, score = 50 + 50 * n * filled // max(total, 1), 0
        for term in {t.translate(LOWER) for t in TERM.findall(query or "")} & c.keys():
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(term in x for x in counts) + 1)))
            score += weight * (10**9 * c[term] // (1000 * c[term] + 20 * length))
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("block", [7, 16_384])
def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, block):
    """Small blocks have many bounds to skip by; repeated texts tie."""
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "SEED", 3)
    asked = ["the of Straße don't", "a b", "", None, "x1 x1 niño THE zzz", "a b c d e f g é日本 s S 1²", "the"]
    queries = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    found = ranked_search.search(docs, "doc_id", "text", queries.withColumnRenamed("doc_id", "item"), "item", "text", k=9).collect()
    for item, query in enumerate(asked):
        assert [(r["rank"], r["doc_id"], r["score"]) for r in sorted(found) if r["item"] == item] == plain_ranking(texts, query, 9)


def test_search_takes_several_passes_over_many_queries(spark, docs, monkeypatch):
    queries = spark.createDataFrame([(i, w) for i, w in enumerate(["the", "of", "x1", "the", "a"])], "item int, text string")
    once = ranked_search.search(docs, "doc_id", "text", queries, "item", "text", k=3).collect()
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    assert sorted(ranked_search.search(docs, "doc_id", "text", queries, "item", "text", k=3).collect()) == sorted(once) and once


def test_search_in_nothing_and_for_nothing(spark, docs):
    queries = spark.createDataFrame([(1, "the")], "item int, text string")
    assert ranked_search.search(docs.limit(0), "doc_id", "text", queries, "item", "text").count() == 0
    assert ranked_search.search(docs, "doc_id", "text", queries.limit(0), "item", "text").count() == 0


def test_a_pair_of_terms_is_bound_by_documents_that_exist():
    weight = ranked_search.np.array([1, 1])
    index = {"keys": [1, 2], "filled": 2, "total": 4, "sizes": ranked_search.squeeze(ranked_search.np.array([2, 2]))}
    index |= {n: ranked_search.squeeze(ranked_search.np.array(v)) for n, v in {"terms": [0, 0, 1, 1], "places": [0, 1, 0, 1], "counts": [9, 1, 1, 9]}.items()}
    postings = ranked_search.Postings(index, ranked_search.Corpus(2, 4, weight, weight))
    assert max(postings.bound((0,)), postings.bound((1,))) < postings.bound((0, 1)) < postings.bound((0,)) + postings.bound((1,))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted([a, b], key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    found = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if w != word and one_edit(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 5 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    return found


@pytest.mark.parametrize("block", [5, 512])
def test_variants_equal_comparing_all_words(spark, monkeypatch, block):
    """Small blocks put words with a common half into many tiles."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(3)
    words = {"".join(rng.choice("abß") for _ in range(rng.randint(2, 8))) for _ in range(250)} | {"separate", "seperate", "separates", "aaaaaaaa", "aaaaaaa"}
    counts = {w: rng.choice([1, 2, 10, 11, 60, 400, 2_000]) for w in words}
    plain = plain_variants(counts)
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(found) == len(counts)
    for row in found:
        assert (row["form"], row["n"], row["n_near"], row["form_n"]) == plain[row["word"]]
        end = row["word"]
        while plain[end][0]:
            end = plain[end][0]
        assert row["root"] == end


def test_words_are_counted_over_whole_texts(docs, texts):
    found = {r["word"]: r["n"] for r in spelling.count_words(docs, "doc_id", "text", 2, damage=3).collect()}
    plain = Counter()
    for i, text in enumerate(texts):
        for word in RUN.findall(text or ""):
            word = word.translate(LOWER)
            code = zlib.crc32(f"{i}:{word}".encode())
            plain[word if code % 3 else word[: code % len(word)] + word[code % len(word) + 1 :]] += 1
    assert found == {w: n for w, n in plain.items() if len(w) >= 2}


def test_no_words_have_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def prints(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return rows.select("i", fingerprints.fingerprint(F.col("text")).alias("f"))


def test_fingerprints_add_up_in_any_order(spark):
    texts = ["One day. It rained.\nThe end.", "The end.\nOne day. It rained.", "One day. It rained.", "The end.", "The end", "", None, "The end.\nThe end."]
    f = {r["i"]: r["f"] for r in prints(spark, *texts).collect()}
    assert f[0] == f[1] and f[5] == f[6] and set(f[5]) == {0}
    assert len({tuple(v) for v in f.values()}) == 6, "a lost full stop or a repeated line changes the fingerprint"
    pair = spark.createDataFrame([(f[2], f[3], f[0])], "a array<bigint>, b array<bigint>, both array<bigint>")
    assert pair.select(fingerprints.add(F.col("a"), F.col("b")), fingerprints.remove(F.col("both"), F.col("b"))).first() == (f[0], f[2])


def test_likeness_is_the_share_in_common(spark):
    rng = random.Random(9)
    sentence = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(6)) + "."
    kept, gone, new = ([sentence() for _ in range(n)] for n in (3_000, 1_000, 1_000))
    # The last text repeats its pieces much more often than a counter can hold.
    long = prints(spark, " ".join(kept + gone), " ".join(kept + new), " ".join(new), "", " ".join(kept[:5] * 4_000))
    joined = long.crossJoin(long.withColumnsRenamed({"i": "j", "f": "g"}))
    like = {(r[0], r[1]): r[2] for r in joined.select("i", "j", fingerprints.likeness(F.col("f"), F.col("g"))).collect()}
    assert all(like[i, i] == 1 for i in range(5)) and all(0 <= v <= 1 for v in like.values())
    assert like[0, 1] == pytest.approx(0.75, abs=0.2) and like[0, 2] < 0.3 and like[0, 3] == 0


@pytest.mark.parametrize("every", [1, 3, 2_000])
def test_rows_stand_beside_the_next_one(spark, monkeypatch, every):
    monkeypatch.setattr(fingerprints, "RANGE", every)
    keys = random.Random(1).sample(range(-500, 10**12), 40)
    rows = spark.createDataFrame([(k, f"t{k}", True) for k in keys] + [(None, "x", True)], "key bigint, text string, copy boolean")
    found = {r["row"]["key"]: r["next"]["text"] for r in fingerprints.beside_next(rows, "key", ["text"]).collect()}
    ordered = sorted(keys)
    assert found == {a: f"t{b}" for a, b in zip(ordered, ordered[1:] + ordered[:1])}
    assert fingerprints.beside_next(rows.limit(0), "key", ["text"]).count() == 0
    assert fingerprints.beside_next(rows.where(f"key = {keys[0]}"), "key", ["text"]).first()["next"]["text"] == f"t{keys[0]}"
