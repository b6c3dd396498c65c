"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

Each rule rejects a document when one share (symbols per word, say) reaches a
cutoff. Cutoffs are chosen per stratum from labelled documents: an exact
binomial test must show that at most ``max_false_rejection`` of the good
documents are lost, at a level corrected for the number of rules and strata.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 100

# A document's share of each kind of blemish, from 0 to 1 (larger values count as 1).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_upper", "n_letters"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class RiskLimits:
    """``max_false_rejection``: share of good documents that all rules together may reject in a stratum.
    ``error``: chance that any chosen cutoff breaks its limit."""

    max_false_rejection: float = 0.02
    error: float = 0.05


def base_failed() -> Column:
    """Too short, or mostly repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def step_of(rule: str) -> Column:
    """The rule's share in hundredths, rounded down; 0 where there is nothing to divide by."""
    part, whole = RULES[rule]
    share = F.when(F.col(whole) > 0, F.floor(STEPS * F.col(part) / F.col(whole))).otherwise(0)
    return F.least(F.lit(STEPS), share).cast("int")


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact chance of at most ``k`` successes among ``n`` of probability ``p``."""
    log_p, log_q = math.log(p), math.log1p(-p)
    terms = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * log_p + (n - i) * log_q for i in range(k + 1))
    return min(1.0, sum(map(math.exp, terms)))


def choose_cutoff(good: dict[int, int], bad: dict[int, int], limit: float, level: float) -> int | None:
    """The cutoff for one rule and stratum, or None when no safe one is of use.

    ``good`` and ``bad`` count labelled documents per step. Cutoffs are tested
    from the mildest down until one fails, so a single level covers them all.
    Of the proven ones, that which removes most bad documents for the good
    ones it costs is taken.
    """
    n, lost, caught = sum(good.values()), 0, 0
    best, gain = None, 0
    for cutoff in range(STEPS, 0, -1):
        lost, caught = lost + good.get(cutoff, 0), caught + bad.get(cutoff, 0)
        if lost > limit * n or binomial_tail(lost, n, limit) > level:
            break
        if caught - 10 * lost > gain:
            best, gain = cutoff, caught - 10 * lost
    return best


def fit_cutoffs(labelled: DataFrame, stratum: str, good: str, limits: RiskLimits = RiskLimits()) -> dict[str, dict[str, int]]:
    """Cutoffs by stratum and rule from documents with text statistics and a 0/1 column ``good``.

    All labelled rows count; rows without a label or a stratum, and those that
    fail the base rules anyway, do not. Only counts per stratum, rule and step
    reach the driver. Strata with too few good documents for a proof get no
    cutoff.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), step_of(r).alias("step")) for r in RULES]))
    counts: dict[tuple[str, str], tuple[dict, dict]] = {}
    rows = (
        labelled.where(F.col(good).isin(0, 1) & F.col(stratum).isNotNull() & ~base_failed())
        .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), steps.alias("at"))
        .groupBy("stratum", "good", "at.rule", "at.step")
        .count()
    )
    for r in rows.collect():
        counts.setdefault((r["stratum"], r["rule"]), ({}, {}))[0 if r["good"] else 1][r["step"]] = r["count"]
    found: dict[str, dict[str, int]] = {}
    for (name, rule), (well, ill) in sorted(counts.items()):
        cutoff = choose_cutoff(well, ill, limits.max_false_rejection / len(RULES), limits.error / len(counts))
        if cutoff is not None:
            found.setdefault(name, {})[rule] = cutoff
    return found


def rejected(stratum: str, cutoffs: dict[str, dict[str, int]]) -> Column:
    """True where a rule's share reaches the cutoff of the row's stratum."""
    out = F.lit(False)
    for name, rules in cutoffs.items():
        hit = F.lit(False)
        for rule, cutoff in rules.items():
            hit = hit | (step_of(rule) >= cutoff)
        out = out | (F.col(stratum).eqNullSafe(F.lit(name)) & hit)
    return out


def judge(measured: DataFrame, labels: DataFrame, key: str, stratum: str, good: str, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with text statistics.

    ``labels`` holds ``key`` and the 0/1 column ``good``; a key labelled both
    ways counts once for each. Null keys never match a label. Documents of a
    null or unlabelled stratum are judged by the base rules alone.
    """
    marks = labels.select(F.col(key).alias("_key"), F.col(good).alias("_good")).distinct()
    labelled = measured.join(marks, measured[key] == marks["_key"])
    cutoffs = fit_cutoffs(labelled, stratum, "_good", limits)
    return measured.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~rejected(stratum, cutoffs)})
