"""Finding and masking credentials in texts with Spark's own string functions.

Three kinds follow fixed patterns. A fourth, ``entropy``, looks at long strings
of letters and digits: within each of their character classes a window slides
over the string and the Shannon entropy of its characters is kept up to date as
one character leaves and one enters. Spans are code-point positions, end
exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "entropy"]

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# A piece of a candidate between slashes, or between a slash and an end.
SEGMENT = r"(?<![A-Za-z0-9+_=-])[A-Za-z0-9+_=-]{20,}+(?=/)|(?<=/)[A-Za-z0-9+_=-]{20,}"
SHORTEST_VALUE = 6

WINDOW = 20
# Least peak entropy in bits, by character class, the first that fits; a window of 20 holds at most 4.32.
# One in a hundred random strings of 20 letters of one case and digits stays below 3.38. Words with a number
# behind them often reach that too, so this form has to meet the general bar.
LEAST_ENTROPY = {
    "[0-9a-fA-F]+": 3.0, "([a-z]+|[A-Z]+)[0-9]+": 3.7, "[A-Z0-9]+": 3.38, "[a-z0-9]+": 3.38, "[A-Za-z0-9+/_=-]+": 3.7,
}
# Strings that look random but aren't secrets: no digit or no letter, running alphabets, placeholders and dashed identifiers.
DASHED_ID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
ALLOWED = [
    r"^[^0-9]*$", r"^[^A-Za-z]*$", r"(?i)0123456789|abcdefghij", r"(?i)example|placeholder|your[-_]", DASHED_ID,
]
# Letters after digits and changes of case that words, names and numbered words don't have.
UNLIKE_WORDS = r"[0-9][A-Za-z]|[a-z][A-Z](?![a-z])|[A-Z]{2}[a-z]|[+]"

SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans_of(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Leftmost, non-overlapping matches as sorted spans; ``keep`` is an array of booleans, one for each match.

    Positions follow from the lengths of the matches and of what stands between them.
    """
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m))
    between = F.transform(F.split(text, pattern, -1), lambda p: F.length(p))
    steps = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("size"), (keep if keep is not None else F.transform(matches, lambda m: F.lit(True))).alias("keep"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def walk(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["size"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(step["keep"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(steps, start, walk, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def peak_entropy(text: Column) -> Column:
    """The highest Shannon entropy, in bits, of any ``WINDOW`` consecutive characters of a string at least that long."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)
    times = lambda letter, window: F.size(F.filter(window, lambda c: c == letter))
    first = F.slice(letters, 1, WINDOW)
    opening = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + weight(times(c, first)))
    state = F.struct(opening.alias("sum"), opening.alias("least"))

    def slide(s: Column, i: Column) -> Column:
        rest = F.slice(letters, i - WINDOW + 1, WINDOW - 1)
        gone, new = times(F.element_at(letters, i - WINDOW), rest), times(F.element_at(letters, i), rest)
        now = s["sum"] - weight(gone + 1) + weight(gone) + weight(new + 1) - weight(new)
        return F.struct(now.alias("sum"), F.least(s["least"], now).alias("least"))

    longer = F.when(F.size(letters) > WINDOW, F.sequence(F.lit(WINDOW + 1), F.size(letters))).otherwise(F.array().cast("array<int>"))
    return F.lit(math.log2(WINDOW)) - F.aggregate(longer, state, slide, lambda s: s["least"]) / WINDOW


def looks_like_path(text: Column) -> Column:
    """Whether a string has three slashes and at least a quarter of it are segments that look like words; random strings have slashes too."""
    known = F.filter(F.split(text, "/"), lambda s: ~s.rlike(UNLIKE_WORDS) | s.rlike(DASHED_ID))
    return text.rlike("/.*/.*/") & (4 * F.length(F.array_join(known, "")) >= F.length(text))


def random_looking(text: Column) -> Column:
    """Whether a candidate reaches the entropy of its narrowest character class and no allowed form explains it."""
    allowed = looks_like_path(text)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    least = F.lit(math.inf)
    for characters, bits in reversed(LEAST_ENTROPY.items()):
        least = F.when(text.rlike(f"^{characters}$"), F.lit(bits)).otherwise(least)
    return F.when(allowed, False).otherwise(peak_entropy(text) >= least)


def pattern_spans(text: Column) -> Column:
    """Spans of the three kinds with a fixed pattern, by start and then kind."""
    values = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2)), lambda v: F.length(v) >= SHORTEST_VALUE)
    found = [spans_of(text, ASSIGNMENT, 0, values), spans_of(text, ACCESS_KEY, 1), spans_of(text, HEX_RUN, 2)]
    return F.array_sort(F.concat(*found))


def entropy_spans(text: Column, known: Column, pattern: str) -> Column:
    """Spans of random-looking strings of a pattern that overlap no known span."""
    judged = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), random_looking)
    return F.filter(spans_of(text, pattern, 3, judged), lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (fixed patterns) and ``secret_spans`` (all kinds), sorted by start and then kind.

    Whole texts are searched. Null and empty texts have no spans. Columns of
    ``docs`` with these two names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("base_spans", pattern_spans(whole)).withColumn("secret_spans", F.col("base_spans"))
    # A path is no secret, but a segment of it may be one.
    for pattern in (CANDIDATE, SEGMENT):
        found = found.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", entropy_spans(whole, F.col("secret_spans"), pattern))))
    return found


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, by: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced; a text without spans stays as it is."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(s: Column, span: Column) -> Column:
        piece = F.array(F.substring(text, s["at"] + 1, span["start"] - s["at"]), F.lit(by))
        parts = F.when(span["start"] >= s["at"], F.concat(s["parts"], piece)).otherwise(s["parts"])
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), parts.alias("parts"))

    masked = F.aggregate(spans, state, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
