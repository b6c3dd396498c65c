"""The trade ledger agrees with a sequential model of the rules on real tables."""

from collections import defaultdict


from barflow.operators import ledger
from barflow.plans import tables
from barflow.plans.signals import signals_full
from barflow.sources.ticks import valid_ticks
from tests.model import run_ledger


def _compare(spark, root):
    sigs = signals_full(spark, root).cache()
    ticks = valid_ticks(tables.messages(spark, root))
    events = ledger.trade_events(ledger.TickPath(ticks), sigs).collect()
    wanted = sigs.select("symbol").distinct()
    tick_rows = ticks.join(wanted, "symbol").select("symbol", "ts", "seq", "ltp").collect()
    by_symbol = defaultdict(list)
    for r in tick_rows:
        by_symbol[r.symbol].append((r.ts, r.seq, r.ltp))
    got = defaultdict(list)
    for e in events:
        got[(e.config_id, e.session_date)].append((e.event_no, e.ts, e.stage, e.price, e.lots, e.remaining_lots))
    n = 0
    for s in sigs.collect():
        expect = run_ledger(s.asDict(), by_symbol[s.symbol])
        mine = [x[1:] for x in sorted(got[(s.config_id, s.session_date)])]
        assert mine == expect, (s.config_id, s.session_date, mine, expect)
        n += len(expect)
    assert n == len(events)
    return n


def test_ledger_matches_model_sf001(spark, sf001):
    assert _compare(spark, sf001) > 0


def test_ledger_matches_model_odd(spark, data_dir):
    assert _compare(spark, f"{data_dir}/odd") > 0
