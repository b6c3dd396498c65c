"""A small sequential model of the strategy rules, written plainly in Python.

Tests run it on collected rows and compare with the Spark jobs.
"""

from __future__ import annotations

import math


def root(x, market):
    return math.sqrt(x) if (market or "").upper() == "IO" else x ** (1 / 3)


def levels(sig_high, sig_low, direction, market, pct, pts):
    d = 1 if direction == "BUY" else -1
    x = sig_high if d == 1 else sig_low
    y = sig_low if d == 1 else sig_high
    trig = x + d * (root(x, market) * 0.2611)
    stop = y - d * (root(y, market) * 0.2611)
    return trig, stop, ladder(trig, d, pct, pts)


def ladder(ep, d, pct, pts):
    t = [ep + d * (ep * p / 100) for p in pct]
    prev = [ep] + t[:3]
    sl = [prev[k] - d * pts[k] for k in range(4)]
    return t, sl


def run_ledger(sig, ticks):
    """Events for one signal. ``sig`` is a dict of signal and settings fields,
    ``ticks`` the (ts, seq, ltp) of its symbol in any order."""
    d = 1 if sig["direction"] == "BUY" else -1
    window = sorted({(t, s, p) for t, s, p in ticks if sig["signal_ts"] <= t < sig["stop_ts"]})
    pct = [sig[f"t{k}_percent"] for k in range(1, 5)]
    pts = [sig[f"sl{k}_points"] for k in range(1, 5)]
    lots = [sig[f"tgt{k}_lots"] for k in range(1, 5)]
    stage = "waiting_entry"
    remaining = sig["entry_lots"]
    events = []
    targets = stops = None
    last = None
    for ts, seq, ltp in window:
        last = ltp
        if stage == "waiting_entry":
            if sig["entry_lots"] > 0 and d * ltp >= d * sig["trigger_price"]:
                stage = "in_position"
                remaining = sig["entry_lots"]
                targets, _ = ladder(ltp, d, pct, pts)
                stops = [sig["initial_stop"], targets[0] - d * pts[1], targets[1] - d * pts[2], targets[2] - d * pts[3]]
                events.append((ts, "in_position", ltp, remaining, remaining))
            continue
        if stage in ("done",) or remaining <= 0:
            continue
        k = {"in_position": 0, "t1_hit": 1, "t2_hit": 2, "t3_hit": 3}[stage]
        if d * ltp <= d * stops[k]:
            events.append((ts, f"exited_sl{k + 1}", ltp, remaining, 0))
            remaining = 0
            stage = "done"
        elif d * ltp >= d * targets[k]:
            if k == 3:
                events.append((ts, "t4_hit", ltp, remaining, 0))
                remaining = 0
                stage = "done"
            elif 0 < lots[k] <= remaining:
                remaining -= lots[k]
                events.append((ts, f"t{k + 1}_hit", ltp, lots[k], remaining))
                stage = f"t{k + 1}_hit"
    if not events:
        events.append((sig["stop_ts"], "expired_stoptime", None, sig["entry_lots"], sig["entry_lots"]))
    elif stage != "done" and remaining > 0:
        events.append((sig["stop_ts"], "squared_off_stoptime", last, remaining, 0))
    return events
