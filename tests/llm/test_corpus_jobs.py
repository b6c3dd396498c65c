"""The corpus jobs over whole tables: held-out documents, columns and sizes, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from barflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up for the test: texts with repeats, a long one, one with a credential, an empty one and one without a text.
TEXTS = {
    1: "the river runs to the sea and the sea is wide", 2: "The river runs to the hills", 3: "", 4: None,
    5: "password = hunter2secret and more words", 6: "a\nb line\nb line\n\n", 7: "naïve café déjà vu " * 2_000,
    **{i: f"the {i} boats on river {i % 7} wait for wind" for i in range(8, 60)},
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en") for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def by_id(found):
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows.keys() == TEXTS.keys()
    return rows


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_shards_tell_sizes_and_checksums(spark, root):
    rows = by_id(queries.shard_documents(spark, root))
    for i, text in TEXTS.items():
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i]["text_crc32"], rows[i]["law"], rows[i]["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "rows", None)
    counts = Counter(r["shard"] for r in rows.values())
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1


def test_language_model_learns_from_other_documents_than_those_held_out(spark, root):
    words = {i: [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in WORD.findall(t or "")] + [None] for i, t in TEXTS.items()}
    known = Counter(w for i, text in words.items() if remainder(i, 7) != 2 for w in text)
    total = known.total()
    rows = by_id(queries.score_documents(spark, root))
    for i, text in words.items():
        row = rows[i]
        assert row["held_out"] == (remainder(i, 7) == 2)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(w in known for w in text), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in text))
        assert row["score"] < 0


def test_quality_scores_hold_out_a_fifth(spark, root):
    for i, row in by_id(queries.score_quality(spark, root)).items():
        assert row["held_out"] == (remainder(i, 5) == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)


def test_word_statistics_of_whole_texts(spark, root):
    for i, row in by_id(queries.judge_documents(spark, root)).items():
        text = TEXTS[i] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_secret_positions(spark, root):
    rows = by_id(queries.scan_secrets(spark, root))
    assert [i for i, r in rows.items() if r["n_assign"] or r["n_access"] or r["n_hex"]] == [5]
    assert rows[5]["n_assign"] == 1 and rows[5]["spans"] == "assign:0:24"
    assert rows[5]["base_sha256"] == hashlib.sha256(b"assign:0:24").hexdigest()


def test_pipeline_keeps_clean_documents_and_packs_them_without_gaps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    given = queries.table(spark, folder, "documents")
    docs = given
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == given.columns, name
        left = corpus_pipeline.materialize(left)
        assert 0 < left.count() <= docs.count(), name
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= queries.SEQUENCE


def test_pipeline_stages_of_no_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    none = queries.table(spark, folder, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
