"""A sparse rule ensemble that scores the quality of documents.

Shallow trees are grown on surface statistics; every path from a root to a node
becomes a rule, a conjunction of comparisons. A lasso-penalised logistic
regression keeps the few rules that matter, and the score is compiled into one
Spark column expression, so scoring needs no model at hand and no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (feature, goes left, threshold): feature <= threshold if left, else feature > threshold.
Condition = tuple[str, bool, float]

# Rows of text statistics hold no label, language or source; these inputs derive from the text alone.
FEATURES = {
    "log_words": "log1p(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "punctuation_per_word": "n_punctuation / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capitals": "n_upper / greatest(n_letters, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "letters": "n_letters / greatest(word_chars, 1)",
}


@dataclass(frozen=True)
class Settings:
    """``max_rows``: labelled rows used for fitting, drawn by a hash of the key."""

    max_rows: int = 20_000
    trees: int = 20
    depth: int = 3
    penalty: float = 0.002
    seed: int = 7


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the intercept and the weights of all rules that hold."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]] = field(default_factory=list)

    def score(self) -> Column:
        """The probability of label 1 over columns named like ``FEATURES``."""
        parts = [F.when(holds(rule), F.lit(weight)).otherwise(0.0) for rule, weight in self.rules]
        total = reduce(lambda a, b: a + b, parts, F.lit(float(self.intercept)))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    tests = [F.col(name) <= limit if left else F.col(name) > limit for name, left, limit in rule]
    return reduce(lambda a, b: a & b, tests)


def tree_rules(node, names: list[str], path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """All paths below a node of a fitted tree, as rules."""
    if node.subtreeDepth() == 0:
        return {path} if path else set()
    split = node.split()
    name, limit = names[split.featureIndex()], split.threshold()
    found = {path} if path else set()
    for left, child in ((True, node.leftChild()), (False, node.rightChild())):
        found |= tree_rules(child, names, tightened(path, (name, left, limit)))
    return found


def tightened(path: tuple[Condition, ...], new: Condition) -> tuple[Condition, ...]:
    """Add a condition, dropping one on the same side of the same feature that it implies."""
    return tuple(sorted([c for c in path if c[:2] != new[:2]] + [new]))


def fit(labelled: DataFrame, label: str, key: str, settings: Settings = Settings()) -> RuleEnsemble:
    """Learn rules from rows with the ``FEATURES`` columns and a 0/1 label.

    Rows with another or no label are left out. With no labelled row the score
    is 0.5 everywhere; with a single label it is that label's smoothed share.
    """
    names = list(FEATURES)
    sample = (
        labelled.where(F.col(label).isin(0, 1))
        .select(F.col(label).cast("double").alias("label"), array_to_vector(F.array(*names)).alias("features"), *names, F.xxhash64(key, F.lit(settings.seed)).alias("_draw"))
        .orderBy("_draw", "label", *names)
        .limit(settings.max_rows)
        .drop("_draw")
        .persist()
    )
    try:
        n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        prior = math.log((ones + 1) / (n - ones + 1))
        if ones in (0, n):
            return RuleEnsemble(prior)
        forest = RandomForestClassifier(
            numTrees=settings.trees, maxDepth=settings.depth, minInstancesPerNode=max(1, min(20, n // 50)), seed=settings.seed, featureSubsetStrategy="sqrt"
        ).fit(sample)
        rules = sorted(set().union(*[tree_rules(t._call_java("rootNode"), names) for t in forest.trees]))
        if not rules:
            return RuleEnsemble(prior)
        marks = F.array(*[holds(r).cast("double") for r in rules])
        binary = sample.select("label", array_to_vector(marks).alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=settings.penalty, maxIter=60, standardization=False).fit(binary)
        weights = lasso.coefficients.toArray()
        return RuleEnsemble(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-4])
    finally:
        sample.unpersist()


def with_features(measured: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to rows with text statistics; empty texts give zeros."""
    return measured.withColumns({name: F.expr(value).cast("double") for name, value in FEATURES.items()})
