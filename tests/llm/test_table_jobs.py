"""Operators that relate rows to each other, held against plain loops."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barflow.llm import embedding_dedup, minhash_dedup, queries, sharding, url_filter
from barflow.llm.components import connected_components


def classes_of(nodes, links):
    root = {n: n for n in nodes}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 1024, 4097])
def test_permutation_is_one_to_one_and_invertible(n):
    places = sharding.permute(np.arange(n), n, seed=3)
    assert sorted(places) == list(range(n))
    assert (sharding.row_at(places, n, seed=3) == np.arange(n)).all()


def test_shards_differ_by_one_row_and_do_not_depend_on_partitions(docs):
    found = [sorted(tuple(r) for r in sharding.shuffle_into_shards(docs.repartition(k), ["doc_id"], 7).select("doc_id", "shard", "slot").collect()) for k in (1, 5)]
    assert found[0] == found[1] and len(found[0]) == docs.count()
    slots = {}
    for _, shard, slot in found[0]:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_of_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "x")] * 50 + [(1, None)] * 30, "doc_id int, text string")
    assert Counter(r["shard"] for r in sharding.shuffle_into_shards(docs, ["doc_id"], 4).collect()) == {0: 20, 1: 20, 2: 20, 3: 20}
    assert sharding.shuffle_into_shards(docs.limit(0), ["doc_id"], 4).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    names = ["_hash", "_place", "row", "number", "at", "part", "shift", "place", "spread", "shard"]
    rows = spark.createDataFrame([tuple(range(i, i + 10)) for i in range(30)], ", ".join(f"`{n}` int" for n in names))
    found = sharding.shuffle_into_shards(rows, ["row", "_hash"], 4)
    assert found.columns == [*names[:-1], "row_number", "shard", "slot"]
    assert sorted(tuple(r)[:9] for r in found.collect()) == [tuple(range(i, i + 9)) for i in range(30)]


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)]
    expected = classes_of({n for link in links for n in link}, links)
    rows = connected_components(spark.createDataFrame([*links, (None, 1)], "a int, b int"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in rows} == {n: c for n, c in expected.items() if n != c}


def windows(text):
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def test_near_duplicates_equal_all_pairs(spark):
    """Copies with a few changed words, a hot group among them, and texts that share a long passage."""
    rng = random.Random(4)
    passage = [f"p{rng.randint(0, 999)}" for _ in range(60)]
    texts = []
    for group in range(40):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(5, 300))]
        for _ in range(60 if group == 0 else rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 50)):
                copy[rng.randrange(len(copy))] = f"n{rng.randint(0, 5000)}"
            texts.append(" ".join(copy))
        texts.append(" ".join([*base[:40], *passage]))
    texts += ["", "", " ", "one two", "one two", "one  two", None, None]
    counts = [Counter(windows(t or "")) for t in texts]
    links = []
    for i, a in enumerate(counts):
        for j, b in enumerate(counts[:i]):
            shared = (a & b).total()
            if texts[i] is not None and (texts[i] == texts[j] or shared and shared >= 0.8 * (a.total() + b.total() - shared)):
                links.append((i, j))
    rows = minhash_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    expected = classes_of(range(len(texts)), links)
    assert {r["doc_id"]: r["class_id"] for r in rows} == expected
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)


def test_near_duplicates_of_null_repeated_and_no_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b c"), (1, "x y z"), (2, "x y z"), (3, "q")], "doc_id bigint, text string")
    found = Counter(tuple(r) for r in minhash_dedup.near_duplicates(docs).collect())
    assert found == {(None, None, True): 2, (1, 1, True): 2, (2, 1, False): 1, (3, 3, True): 1}
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_alignment_counts_windows_in_order():
    a = np.arange(100, dtype=np.uint32)
    assert minhash_dedup.ordered_similarity(a, a, 0.8) == 1
    assert minhash_dedup.ordered_similarity(a, np.delete(a, [3, 50, 51]), 0.8) == pytest.approx(0.97)
    assert minhash_dedup.ordered_similarity(a, np.concatenate([a[50:], a[:50]]), 0.8) == 0
    moved = np.concatenate([a[5:], a[:5]])
    assert minhash_dedup.ordered_similarity(a, moved, 0.8) == pytest.approx(95 / 105)


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 32))
    found = [(base[i % 60 if i % 3 else 0] + rng.standard_normal(32) * 0.12).astype(np.float32) for i in range(300)]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(found)]
    odd = [(300, None, 0), (301, [0.0] * 32, 0), (302, [float("nan")] * 32, 0), (303, [None] * 32, 1), (304, found[0].tolist(), None), (305, [1.0, 2.0], 0), (306, [], 0), (307, [float("inf")] * 32, 0)]
    result = embedding_dedup.near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int"), settings=embedding_dedup.Settings(part=50)).collect()
    unit = np.array(found, np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    np.fill_diagonal(near, False)
    links = list(zip(*np.nonzero(near)))
    expected = classes_of(range(308), links)
    exact = sum(r["n_links"] == near[r["vec_id"]].sum() for r in result if r["vec_id"] < 300)
    assert len(links) > 1_000 and exact >= 297, "a link is missed once in a thousand at most"
    assert {r["vec_id"]: r["component_id"] for r in result} == expected
    assert all(r["n_links"] == 0 and r["kept"] for r in result if r["vec_id"] >= 300)


def test_vector_links_of_a_large_group_with_many_copies(spark):
    settings = embedding_dedup.Settings(part=40)
    assert settings.grids(2_000)[1] >= 2 and settings.grids(40) == (1, 0)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((900, 32))
    found = np.concatenate([base, base[:600] + rng.standard_normal((600, 32)) * 0.14, base[:500] * 2, np.repeat(base[7:8], 1_000, axis=0)]).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), "one") for i, v in enumerate(found)], "vec_id bigint, embedding array<float>, label string")
    result = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(rows, settings=settings).collect()}
    unit = found.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    counts = np.array([result[i]["n_links"] for i in range(len(found))])
    assert (counts <= near.sum(axis=1)).all() and counts.sum() >= 0.998 * near.sum() and (counts == near.sum(axis=1)).mean() > 0.99
    assert result[2_500]["component_id"] == 7 and result[2_500]["n_links"] > 1_000


URLS = {
    "http://Shop.COM/x?y=1": ("shop.com", "/x", "com/", "allow"),
    "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://m.example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_url_rule_decides(spark):
    rules = [url_filter.UrlRule("com/", "allow"), url_filter.UrlRule("example.com/en/", "block"), url_filter.UrlRule("www.example.com/en/", "allow")]
    pages = spark.createDataFrame([(u, "x") for u in URLS], "url string, host string")
    unlabelled = pages.select("url", F.lit(None).cast("int").alias("label"))
    for row in url_filter.filter_urls(pages, rules, unlabelled).collect():
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == URLS[row["url"]]


def test_url_trees_learn_the_look_of_hosts(spark):
    url = lambda i: f"http://best-{i}-deals-now.org/{i}?a={i}&b=2" if i % 2 else f"http://library{i % 9}.org/read/{'abc'[i % 3]}"
    labels = spark.createDataFrame([(url(i), i % 2) for i in range(400)], "url string, label int")
    pages = spark.createDataFrame([(i, url(i)) for i in range(400, 600)], "page_id int, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages, [], labels).collect()}
    assert len(verdicts) == 200 and all(v == ("block" if i % 2 else "allow") for i, v in verdicts.items())


def test_vector_links_of_repeated_ids_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, 1.0], 1), (None, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {tuple(r) for r in embedding_dedup.near_duplicates(vectors).collect()}
    assert found == {(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, True)}
    assert embedding_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_near_duplicate_rows_go_whatever_their_ids(spark):
    rows = [(7, "a b c"), (7, "x y z"), (3, "x y z"), (5, "k l m"), (5, "k l m"), (None, "q r s"), (None, "q r s"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.near_duplicates_stage(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter(r["text"] for r in left.collect()) == {"a b c": 1, "x y z": 1, "k l m": 1, "q r s": 1, None: 1}


def test_host_labels_leave_uncertain_hosts_out(spark):
    hosts = {"adult-x.example.net": 1, "free-bets.org": 1, "m.ads-track.org": 1, "bigcasino.net": 1, "roads.org": 0, "alphabet.net": 0, "my-site.org": None, "news24.net": None}
    urls = spark.createDataFrame([(h, f"http://{h}/a") for h in hosts], "host string, url string")
    assert {r[0]: r[1] for r in urls.select("host", queries.host_label(F.col("url"))).collect()} == hosts


def test_bad_hosts_without_a_label_are_blocked(spark, tmp_path):
    """Bad hosts that no listed word gives away, under suffixes that no rule covers; all made up."""
    names = ["river", "garden", "window", "mountain", "paper", "silver", "market", "forest"]
    good = [f"http://{'www.' if i % 3 else ''}{names[i % 8]}{names[i // 8 % 8]}.{'org' if i % 2 else 'net'}/en/{i}" for i in range(600)]
    bad = [f"http://{w}-{names[i % 8]}.{s}/en/{i}" for i in range(20) for w in ("free-bets", "adult-x", "ads-track") for s in ("com", "net", "org")]
    held_out = [f"http://{w}.{s}/en/7" for w in ("win-big-money", "hot-girls-x", "cheap-meds-now") for s in ("net", "org")]
    urls = good + bad + held_out
    spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = {urls[r["page_id"]]: r["verdict"] for r in queries.judge_urls(spark, str(tmp_path)).collect()}
    assert all(verdicts[u] == "block" for u in held_out)
    assert all(verdicts[u] == "allow" for u in good)
