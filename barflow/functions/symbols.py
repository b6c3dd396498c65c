"""Instrument symbol forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that cannot appear in a file or folder name, plus space; each
# becomes an underscore in the path-safe form.
PATH_UNSAFE_CHARS = '<>:"/\\|?* '


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qualified_symbol(symbol) -> Column:
    """Exchange-qualified form: 'NSE:' is prefixed unless the symbol has a colon."""
    s = _col(symbol)
    return F.when(s.contains(":"), s).otherwise(F.concat(F.lit("NSE:"), s))


def bare_symbol(symbol) -> Column:
    """The text after the last colon."""
    return F.substring_index(_col(symbol), ":", -1)


def file_symbol(symbol) -> Column:
    """Path-safe form of the symbol."""
    return F.translate(_col(symbol), PATH_UNSAFE_CHARS, "_" * len(PATH_UNSAFE_CHARS))
