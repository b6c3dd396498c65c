"""Fingerprints of texts as sums over their paragraphs.

Every paragraph (a line that isn't empty) hashes to a wide vector of numbers,
and a text's fingerprint is the sum of its paragraphs' vectors modulo 2**62. So
the order of paragraphs doesn't matter, and a paragraph can be added to or
taken from a fingerprint without the rest of the text.

A vector has three parts: ``WHOLE`` hashes of the whole paragraph, which tell
different texts apart; the number of its pieces, which are runs of words without
punctuation; and counters, which say for each bit of the pieces' hashes how
often it is set. Five counters share a number, with 12 bits each. A bit is set
in about half of the pieces, so the rest is small and known from these 12 bits.
The counters of two texts differ the more, the more pieces only one of them has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODULUS_MASK = (1 << 62) - 1
WHOLE = 4
COUNTER_BITS = 12
SHARED = 5
LOWEST_BITS = sum(1 << k * COUNTER_BITS for k in range(SHARED))
HASHES = 2

PIECE_END = r"[.,;:!?\n。、！？]\s*"

# One of so many documents begins a new range of ids.
RANGE = 2_000


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of BIGINT; a null or empty text has zeros only."""
    text = F.coalesce(text, F.lit(""))
    whole = ", ".join(f"(s[{i}] + (xxhash64(p, {i}L) & {MODULUS_MASK}L)) & {MODULUS_MASK}L" for i in range(WHOLE))
    bits = ", ".join(f"(s[{i}] + (shiftrightunsigned(h, {i}) & {LOWEST_BITS}L)) & {MODULUS_MASK}L" for i in range(COUNTER_BITS))
    zeros = lambda n: F.array_repeat(F.lit(0).cast("bigint"), n)
    filled = lambda parts: F.filter(parts, lambda p: p != "")
    counters = lambda hashes: F.concat(F.array(F.size(hashes).cast("bigint")), *[
        _fold(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(i))) if i else hashes, zeros(COUNTER_BITS), f"(s, h) -> array({bits})") for i in range(HASHES)
    ])
    hashes = F.transform(filled(F.split(text, PIECE_END)), lambda p: F.xxhash64(p))
    # As an array's only element, the hashes are found once for all that is made of them.
    return F.concat(_fold(filled(F.split(text, "\n")), zeros(WHOLE), f"(s, p) -> array({whole})"), F.flatten(F.transform(F.array(hashes), counters)))


def _fold(items: Column, start: Column, step: str) -> Column:
    """Fold an array with a step written in SQL, which is much shorter here than nested calls."""
    return F.call_function("aggregate", items, start, F.expr(step))


def _combine(a: Column, b: Column, how: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with(a, b, lambda x, y: how(x, y).bitwiseAND(F.lit(MODULUS_MASK)))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return _combine(a, b, lambda x, y: x + y)


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of a text without the paragraphs that ``b`` was made of."""
    return _combine(a, b, lambda x, y: x - y)


def _surplus(fingerprint: Column) -> Column:
    """In how many more pieces each bit is set than not."""
    pieces, half = F.element_at(fingerprint, WHOLE + 1), 1 << COUNTER_BITS
    count = lambda x, k: F.shiftright(x, k * COUNTER_BITS).bitwiseAND(F.lit(half - 1))
    centred = lambda n: (n + half).bitwiseAND(F.lit(2 * half - 1)) - half
    packed = F.slice(fingerprint, WHOLE + 2, COUNTER_BITS * HASHES)
    return F.flatten(F.transform(packed, lambda x: F.array(*[centred(2 * count(x, k) - pieces) for k in range(SHARED)])))


def likeness(a: Column, b: Column) -> Column:
    """About how large a share of their pieces two texts have in common, from 0 to 1.

    Equal fingerprints give 1. Others are off by about 0.09, as there are 120 counters.
    """
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("bigint"), lambda s, x: s + x)

    def shared(of: Column) -> Column:
        both = total(F.zip_with(of["a"], of["b"], lambda x, y: x * y))
        own = total(F.zip_with(of["a"], of["b"], lambda x, y: x * x + y * y))
        return F.when(own > 0, F.greatest(F.lit(0.0), 2 * both / own)).otherwise(0.0)

    # As an array's only element, the numbers are found once for both sums.
    found = F.transform(F.array(F.struct(_surplus(a).alias("a"), _surplus(b).alias("b"))), shared)
    return F.when(a == b, 1.0).otherwise(F.element_at(found, 1))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def beside_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Return each row as a struct ``row``, and the ``columns`` of the row with the next larger ``key`` as a struct ``next``.

    ``key`` is a whole number; rows without one are left out, and rows with
    equal keys follow each other in any order. After the last row comes the
    first. Rows are dealt out by ranges of keys, and a new range begins at about
    one key in ``RANGE``; the driver holds a number for each range. A row that
    begins a range is also sent to the range before.
    """
    rows = rows.where(F.col(key).isNotNull())
    begins = F.when(F.pmod(F.xxhash64(key), F.lit(RANGE)) == 0, F.col(key))
    first, others = rows.agg(F.min(key), F.collect_set(begins)).first()
    starts = sorted({first, *others}) if others or first is not None else [0]

    # A binary search: how many ranges begin at or before the key.
    listed, steps = F.lit(starts), [1 << k for k in reversed(range(len(starts).bit_length()))]
    search = lambda at, step: F.when(F.get(listed, at + step - 1) <= F.col(key), at + step).otherwise(at)
    own = F.aggregate(F.lit(steps), F.lit(0), search)
    placed = rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), own.alias("range"))
    before = F.when(F.col("range") == 1, len(starts)).otherwise(F.col("range") - 1)
    place = lambda number, copy: F.struct(number.alias("range"), F.lit(copy).alias("copy"))
    twice = F.array(place(F.col("range"), False), place(before, True))
    is_first = F.get(listed, F.col("range") - 1) == F.col("key")
    dealt = placed.select("row", "key", F.explode(F.when(is_first, twice).otherwise(F.slice(twice, 1, 1))).alias("place"))
    following = F.lead(F.struct(*[F.col(f"row.`{c}`").alias(c) for c in columns])).over(Window.partitionBy("place.range").orderBy("place.copy", "key"))
    return dealt.select("row", following.alias("next"), "place.copy").where("not copy").drop("copy")
