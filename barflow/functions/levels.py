"""Entry trigger, initial stop and the four-step target/stop ladder.

Formulas (d = +1 for BUY, -1 for SELL; r = square root for option markets
'IO', cube root x^(1/3) otherwise; factor 0.2611):

* trigger      = x + d * (r(x) * 0.2611), x = high (BUY) or low (SELL)
* initial stop = y - d * (r(y) * 0.2611), y = low (BUY) or high (SELL)
* Tk           = EP + d * (EP * pct_k / 100), k = 1..4 (targets do not compound)
* SLk          = T(k-1) - d * points_k, with T0 = EP

The operation order is kept as written so results agree to the last bit with a
straightforward evaluation; the cube root is a power 1/3, not cbrt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_FACTOR = 0.2611


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def direction_sign(direction="direction") -> Column:
    """+1 for BUY, -1 for SELL."""
    return F.when(_col(direction) == "BUY", F.lit(1)).otherwise(F.lit(-1))


def root(x, market="market") -> Column:
    """Square root for option markets ('IO', any case), else the power 1/3."""
    x = _col(x)
    return F.when(F.upper(_col(market)) == "IO", F.sqrt(x)).otherwise(F.pow(x, F.lit(1.0 / 3.0)))


def entry_trigger(high="sig_high", low="sig_low", direction="direction", market="market") -> Column:
    d = direction_sign(direction)
    x = F.when(_col(direction) == "BUY", _col(high)).otherwise(_col(low))
    return x + d * (root(x, market) * F.lit(ROOT_FACTOR))


def initial_stop(high="sig_high", low="sig_low", direction="direction", market="market") -> Column:
    d = direction_sign(direction)
    y = F.when(_col(direction) == "BUY", _col(low)).otherwise(_col(high))
    return y - d * (root(y, market) * F.lit(ROOT_FACTOR))


def ladder_columns(price, direction="direction", prefix: str = "") -> dict[str, Column]:
    """Columns t1..t4 and sl1..sl4 computed from ``price`` and the settings columns
    t<k>_percent and sl<k>_points."""
    ep = _col(price)
    d = direction_sign(direction)
    targets = [ep + d * (ep * F.col(f"t{k}_percent") / F.lit(100)) for k in range(1, 5)]
    prev = [ep] + targets[:3]
    stops = [prev[k - 1] - d * F.col(f"sl{k}_points") for k in range(1, 5)]
    out = {f"{prefix}t{k}": targets[k - 1] for k in range(1, 5)}
    out.update({f"{prefix}sl{k}": stops[k - 1] for k in range(1, 5)})
    return out


def blocked_target() -> Column:
    """The first of targets 1 to 3 that can't be reached, as its step closes no
    lots or more than are left; null if none, or if the lots run out before."""
    found, left, running = F.lit(None).cast("int"), F.col("entry_lots"), F.col("entry_lots") > 0
    for k in range(1, 4):
        step = F.col(f"tgt{k}_lots")
        blocked = (step < 1) | (step > left)
        found = F.coalesce(found, F.when(running & blocked, F.lit(k)))
        running = running & ~blocked & (step < left)
        left = left - step
    return found
