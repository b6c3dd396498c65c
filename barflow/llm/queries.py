"""Corpus jobs over a folder of Parquet tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import byte_bpe, embedding_dedup, fingerprints, minhash_dedup, packing, quality_classifier, quality_rules, ranked_search, secret_scan, sharding, spelling, suffix_tree, url_filter
from barflow.llm.statistics import text_statistics
from barflow.session import materialize

N_SHARDS = 16
SEQUENCE = 4096
LEAST_QUALITY = 0.3

URL_RULES = [
    url_filter.UrlRule("com/", "allow"),
    url_filter.UrlRule("example.com/en/", "block"),
    url_filter.UrlRule("www.example.com/en/", "allow"),
    url_filter.UrlRule("net/es/", "block"),
    url_filter.UrlRule("net/fr/", "block"),
]

# Hosts that label the URLs from which the filter's trees learn. Long words count anywhere in a host, short ones
# only between dots, hyphens and digits, as they are part of many harmless words.
BAD_HOST = "|".join([
    "casino|gambling|jackpot|lottery|poker|betting|pills|viagra|pharmacy|porn|hentai|escort|spam|malware|phishing|warez|torrent|adserver|doubleclick|clickbait",
    "(^|[-.0-9])(adult|ads?|adv|banners?|bets?|bingo|cams?|clicks?|crack|dating|loans?|nude|popups?|sex|slots?|track|tracker|trackers|tracking|xxx)([-.0-9]|$)",
])
# Names of letters alone. Others without a bad word are uncertain.
PLAIN_HOST = "^[a-z]+([.][a-z]+)+$"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot after a reproducible shuffle into 16 shards of equal row counts.

    Only ids, sizes and checksums are shuffled, not the texts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select("doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(docs, ["doc_id"], N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside a held-out fifth."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    measured = quality_classifier.with_features(materialize(text_statistics(docs))).withColumn("held_out", held_out)
    labels = table(spark, root, "labels").select("doc_id", "quality")
    model = quality_classifier.fit(measured.where(~held_out).join(labels, "doc_id"), "quality", "doc_id")
    return measured.withColumn("score", model.score()).select("doc_id", "held_out", "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def host_label(url: Column) -> Column:
    """1 for the usual kinds of bad hosts, 0 for plain names without such a word, null for uncertain hosts."""
    host = url_filter.host_of(url)
    return F.when(host.rlike(BAD_HOST), 1).when(host.rlike(PLAIN_HOST), 0)


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES, pages.select("url", host_label(F.col("url")).alias("label"))).select("page_id", "host", "path", "rule", "verdict")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether it passes the quality rules."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    measured = materialize(text_statistics(docs))
    judged = quality_rules.judge(measured, table(spark, root, "labels"), "doc_id", "lang", "quality")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.span_text(F.col("base_spans")), 256).alias("base_sha256"), secret_scan.span_text(F.col("secret_spans")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to, and which one of them is kept."""
    return minhash_dedup.near_duplicates(table(spark, root, "documents").select("doc_id", "text"))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed(docs: DataFrame) -> DataFrame:
    """Tokenise documents and place them in sequences of 4,096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(docs, "doc_id", "text", file.read(), SEQUENCE)
    return packing.pack(pieces, SEQUENCE)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return packed(table(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of every document, byte-level BPE encoded and decoded again."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, root, "documents"), "doc_id", "text", ranks), "doc_id", ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """log10 probabilities of every document by a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scored = suffix_tree.score(docs, "doc_id", "text", "training")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-duplicate vectors within each label."""
    return embedding_dedup.near_duplicates(table(spark, root, "embeddings"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are.

    The edit replaces the second half of a text by the beginning of the next document.
    """
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("row.text")
    pairs = fingerprints.beside_next(docs.withColumn("own", fingerprints.fingerprint(F.col("text"))), "doc_id", ["text", "own"])
    edited = F.concat(F.left("row.text", n - F.floor(n / 2)), F.left("next.text", F.floor(n / 2)))
    found = pairs.select("row.doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "row.own", F.col("next.own").alias("next"))
    found = found.select("*", fingerprints.fingerprint(F.col("edited")).alias("after"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own")).alias("fingerprint"), fingerprints.as_text(F.col("after")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("after")).alias("near_edited"), fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The common words of all documents, each led to its most common spelling.

    One in 199 words of a document is misspelt on purpose, so that there are variants to find.
    """
    words = spelling.count_words(table(spark, root, "documents"), "doc_id", "text", least_length=6, damage=199)
    return spelling.group_variants(words.where("n >= 5"))


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by the terms they share."""
    found = ranked_search.search(table(spark, root, "documents"), "doc_id", "text", table(spark, root, "benchmark"), "item_id", "text")
    return found.select("item_id", "rank", "doc_id", "score")
