"""Cleaning a text corpus and packing it for training, stage by stage.

Each stage takes the documents that the stages before it left and returns those
that stay, with the same columns; the last one returns where their tokens lie
in training sequences. Every stage's result is stored before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import minhash_dedup, quality_classifier, quality_rules, queries, secret_scan
from barflow.llm.statistics import STATISTICS, text_statistics
from barflow.session import materialize


def measured(docs: DataFrame) -> DataFrame:
    """Documents as one column ``row``, beside their ids, languages and text statistics.

    A stage measures twice, to fit and to decide: that takes less room than a stored copy of all texts.
    """
    found = text_statistics(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    return found.select("row", F.col("row.doc_id").alias("doc_id"), F.col("row.lang").alias("lang"), *STATISTICS)


def quality_rules_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, mostly repetition, or beyond a proven cutoff for their language."""
    judged = quality_rules.judge(measured(docs), queries.table(spark, root, "labels"), "doc_id", "lang", "quality")
    return judged.where("kept").select("row.*")


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier learned from the labelled ones finds poor."""
    scored = quality_classifier.with_features(measured(docs))
    labels = queries.table(spark, root, "labels").select("doc_id", "quality")
    model = quality_classifier.fit(scored.drop("row").join(labels, "doc_id"), "quality", "doc_id")
    return scored.where(model.score() >= queries.LEAST_QUALITY).select("row.*")


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each class of near-duplicates, whatever their ids; rows without a text stay."""
    # Stored, so that every reading finds the same numbers.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = minhash_dedup.near_duplicates(rows.select("_row", "text"), "_row").where("not kept").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def secrets_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials in the texts; documents without any stay as they are."""
    found = secret_scan.find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    text = secret_scan.mask(F.col("text"), F.col("secret_spans"))
    masked = F.size("secret_spans") > 0
    changed = {"text": text, "n_chars": F.when(masked, F.length(text)).otherwise(F.col("row.n_chars"))}
    return found.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def packing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return queries.packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules_stage),
    ("quality_classifier", quality_classifier_stage),
    ("near_duplicates", near_duplicates_stage),
    ("secrets", secrets_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``root``."""
    docs = queries.table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
