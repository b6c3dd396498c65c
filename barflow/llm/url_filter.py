"""URL filtering by an allow and block list, with a learned judgement for the rest.

Everything runs on Spark's own functions: the list is compiled into a column
expression, and gradient-boosted trees over lexical features judge the URLs
that no rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host followed by the start of a path, like ``example.com/en/``; it covers subdomains."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host) :]


@dataclass(frozen=True)
class Settings:
    """``max_rows``: labelled URLs used for fitting, drawn by a hash of the URL."""

    max_rows: int = 20_000
    trees: int = 12
    depth: int = 4
    seed: int = 7


COMMON = 10_000

LEXICAL = ["url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_share", "suffix_blocked"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(rules: list[UrlRule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of pattern and verdict, or null."""
    out = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        chosen = F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(fits & F.col("path").startswith(rule.path), chosen).otherwise(out)
    return out


def entropy_of(text: Column) -> Column:
    """Shannon entropy of a string's characters in bits; 0 when empty."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.size(letters)
    shares = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda d: d == c)) / n)
    return F.when(n > 0, F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))).otherwise(0.0)


def suffix_of(host: Column) -> Column:
    """The last label of a host."""
    return F.substring_index(host, ".", -1)


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the features that need the URL alone; null URLs count as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    return pages.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_depth": F.size(F.split("host", "[.]")).cast("double"),
        "path_depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "hyphens": (F.length("host") - F.length(F.translate("host", "-", ""))).cast("double"),
        "entropy": entropy_of(F.col("host")),
        "parameters": F.size(F.regexp_extract_all(url, F.lit("[?&][^=&#]+="), F.lit(0))).cast("double"),
        "suffix": suffix_of(F.col("host")),
    })


def suffix_statistics(pages: DataFrame) -> DataFrame:
    """Per common host suffix: its share of all URLs and the smoothed share that is blocked among its labelled ones.

    Common are those of at least one URL in ``COMMON``, so there are no more than that many.
    """
    counts = pages.groupBy("suffix").agg(F.count("*").alias("_n"), F.count("label").alias("_labelled"), F.coalesce(F.sum("label"), F.lit(0)).alias("_blocked"))
    total = counts.agg(F.greatest(F.sum("_n"), F.lit(1)).alias("_all"), (F.coalesce(F.sum("_blocked"), F.lit(0)) + 1).alias("_b"), (F.coalesce(F.sum("_labelled"), F.lit(0)) + 2).alias("_l"))
    # The joined side is one row.
    return counts.join(F.broadcast(total)).select(
        "suffix", (F.col("_n") / F.col("_all")).alias("suffix_share"), ((F.col("_blocked") + 10 * F.col("_b") / F.col("_l")) / (F.col("_labelled") + 10)).alias("suffix_blocked")
    ).where(F.col("suffix_share") >= 1 / COMMON)


def with_suffixes(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the statistics of each URL's suffix, 0 for rare ones. They are few enough to be sent to all tasks."""
    return urls.join(F.broadcast(suffixes), "suffix", "left").fillna(0.0, ["suffix_share", "suffix_blocked"])


def filter_urls(pages: DataFrame, rules: list[UrlRule], labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row with a ``url``.

    The longest fitting rule decides. Other URLs are judged by boosted trees
    learned from ``labels`` (``url`` and ``label``, 1 to block). Without labels
    of both kinds no trees can be grown and those URLs are allowed. Null and malformed
    URLs have an empty host and path and are judged like any other. Columns of
    ``pages`` with the names of results give way to them.
    """
    listed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    listed = listed.withColumn("_rule", best_rule(rules))
    known = labels.select("url", "label").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    known = lexical_features(known)
    suffixes = suffix_statistics(known)
    model = grow(with_suffixes(known.where(F.col("label").isin(0, 1)), suffixes), settings)
    by_rule = listed.select(*[c for c in listed.columns if c != "_rule"], F.col("_rule.pattern").alias("rule"), F.col("_rule.verdict").alias("verdict"))
    if model is None:
        return by_rule.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    extra = [*LEXICAL, "suffix", "features", "rawPrediction", "probability", "prediction"]
    packed = by_rule.select(F.struct(*by_rule.columns).alias("_row"), "url", "host", "path")
    judged = with_suffixes(lexical_features(packed), suffixes)
    judged = model.transform(VectorAssembler(inputCols=LEXICAL, outputCol="features").transform(judged))
    blocked = vector_to_array("probability")[1] >= 0.5
    verdict = F.coalesce("_row.verdict", F.when(blocked, "block").otherwise("allow"))
    return judged.withColumn("_verdict", verdict).drop(*extra).select(*[F.col(f"_row.`{c}`").alias(c) for c in by_rule.columns if c != "verdict"], F.col("_verdict").alias("verdict"))


def grow(labelled: DataFrame, settings: Settings):
    """Boosted trees from a bounded draw of labelled URLs, or None unless both labels occur."""
    sample = (
        labelled.select(F.col("label").cast("double").alias("label"), *LEXICAL, F.xxhash64("url", F.lit(settings.seed)).alias("_draw"))
        .orderBy("_draw", "label", *LEXICAL)
        .limit(settings.max_rows)
        .drop("_draw")
        .persist()
    )
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        vectors = VectorAssembler(inputCols=LEXICAL, outputCol="features").transform(sample).select("label", "features")
        return GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, seed=settings.seed).fit(vectors)
    finally:
        sample.unpersist()
