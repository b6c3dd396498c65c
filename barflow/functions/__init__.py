"""Column expressions shared by the operators: time grids, level formulas, symbols."""

from barflow.functions.levels import direction_sign, entry_trigger, initial_stop, ladder_columns, root
from barflow.functions.symbols import bare_symbol, file_symbol, qualified_symbol
from barflow.functions.time import (
    add_minutes,
    add_seconds,
    bar_color,
    epoch_to_local,
    hour_grid_floor,
    parse_hmm,
)

__all__ = [
    "add_minutes",
    "add_seconds",
    "bar_color",
    "bare_symbol",
    "direction_sign",
    "entry_trigger",
    "epoch_to_local",
    "file_symbol",
    "hour_grid_floor",
    "initial_stop",
    "ladder_columns",
    "parse_hmm",
    "qualified_symbol",
    "root",
]
