"""Which positional trades are taken: an open trade blocks new signals and an
exit blocks the rest of its day; a carried position blocks up to its date."""

import datetime as dt

from barflow.plans.legacy import taken_signals

D = [dt.date(2026, 2, 2) + dt.timedelta(days=i) for i in range(8)]
FOREVER = dt.date(9999, 12, 31)


def _walk(rows, blocked):
    out = []
    for cfg in sorted({r[0] for r in rows}):
        until = blocked.get(cfg)
        for _, day, block in sorted(r for r in rows if r[0] == cfg):
            if until is None or day > until:
                out.append((cfg, day))
                until = block
    return sorted(out)


def test_walk_matches_a_plain_loop(spark):
    rows = [
        # A: a trade held two days blocks the next day's signal.
        ("A_0", D[0], D[1]), ("A_0", D[1], D[1]), ("A_0", D[2], D[2]), ("A_0", D[3], D[3]),
        # B: never exits, so nothing after it is taken.
        ("B_1", D[0], FOREVER), ("B_1", D[4], D[4]),
        # C: carried from saved state up to D[2].
        ("C_2", D[1], D[1]), ("C_2", D[3], D[5]), ("C_2", D[5], D[5]), ("C_2", D[6], D[6]),
    ]
    blocked = {"C_2": D[2]}
    summary = spark.createDataFrame(rows, "config_id string, session_date date, block_date date")
    carried = spark.createDataFrame(list(blocked.items()), "config_id string, blocked_until date")
    got = sorted((r.config_id, r.session_date) for r in taken_signals(summary, carried).collect())
    assert got == _walk(rows, blocked)
    assert ("A_0", D[1]) not in got and ("B_1", D[4]) not in got and ("C_2", D[1]) not in got
