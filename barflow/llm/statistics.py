"""Surface statistics of whole texts, one row per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.text import Slice, flags, mix, repeated, salts, slices

STATISTICS = [
    "n_chars_all", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_upper", "n_letters", "n_digits", "n_punctuation",
]

SYMBOLS = flags("#*$%&|<>")
UPPER = flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | flags("abcdefghijklmnopqrstuvwxyz")
DIGITS = flags("0123456789")
PUNCTUATION = flags(".,;:!?\"'()-")
WINDOW = 3


def measure(part: Slice) -> dict[str, np.ndarray]:
    """All statistics of the texts of one slice."""
    data, n = part.data, part.n
    points = (data & 0xC0) != 0x80
    words = part.words()
    text = part.text_of(part.starts)
    salt = salts(text)

    window = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7) if len(words) >= WINDOW else words[:0]
    whole = text[: len(window)] == text[WINDOW - 1 :][: len(window)]
    at = np.flatnonzero(whole)
    twice = at[repeated(mix(window[at]) ^ salt[at], sizes=True) > 1]
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[twice + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    filled = part.offsets[:-1][np.diff(part.offsets) > 0]
    line_starts = np.unique(np.concatenate([filled, breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_text = part.text_of(line_starts)
    following = np.append(line_starts[1:], len(data))
    ends_in_break = data[following - 1] == 0x0A if len(following) else np.zeros(0, bool)
    line_ends = following - ends_in_break
    seen = np.concatenate([[0], np.cumsum(part.inside)])
    worded = seen[line_ends] > seen[line_starts]
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    again = repeated(part.hashes(line_starts, line_ends) ^ salts(line_text))

    def per_text(of: np.ndarray) -> np.ndarray:
        return np.bincount(of, minlength=n).astype(np.int64)

    return {
        "n_chars_all": part.count(points),
        "n_words": per_text(text),
        "word_chars": part.count(points & part.inside),
        "n_symbols": part.count(SYMBOLS[data]),
        "n_lines": per_text(line_text),
        "n_dup_lines": per_text(line_text[again]),
        "n_repeat_words": per_text(text[covered]),
        "n_distinct_words": per_text(text[~repeated(words ^ salt)]),
        "n_upper": part.count(UPPER[data]),
        "n_letters": part.count(LETTERS[data]),
        "n_digits": part.count(DIGITS[data]),
        "n_punctuation": part.count(PUNCTUATION[data]),
    }


def text_statistics(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the ``STATISTICS`` columns (BIGINT); the text column goes unless ``keep_text`` is set.

    Whole texts are measured. A null text counts as empty: every statistic is
    0. Columns of ``docs`` named like a statistic give way to it. ``n_lines``
    counts the lines with a word; ``n_repeat_words`` the words inside
    three-word windows that the text holds at least twice.
    """
    kept = [c for c in docs.columns if c not in STATISTICS and (keep_text or c != text)]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"{s} bigint" for s in STATISTICS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(part) for _, part in slices(batch.column(batch.num_columns - 1))]
            if found:
                columns = [pa.array(np.concatenate([f[s] for f in found])) for s in STATISTICS]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], [*kept, *STATISTICS])

    return docs.select(*kept, F.col(text).alias("_measured")).mapInArrow(run, schema)
