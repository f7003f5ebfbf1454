"""Steps that cases skip, add or do too early, and order rules they break, against brute force."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from test_bruteforce import TRACES, _declare_brute, _log, _ordered_traces

from tracemill.functions.log import cases
from tracemill.operators import constraints
from tracemill.plans import claims
from tracemill.session import scratch_dir
from tracemill.sources.claims import CLAIM_EVENTS_SCHEMA
from tracemill.sources.nets import build_net
from tracemill.streaming.claims import run_first_deviations


def test_declare_violations_match_brute_force(spark):
    traces = [*TRACES, *["abcd"] * 20, "abdc", "acbd", "bcd"]
    log = _log(spark, [list(t) for t in traces])
    ordered = _ordered_traces(spark, log)
    ids = [r.case_id for r in cases(log).orderBy("case_id").collect()]
    rules = {k: c / s for k, (s, c) in _declare_brute(ordered).items() if k[0] in constraints.ORDER_RULES and s / len(ordered) >= 0.1 and c / s >= 0.8}
    want = set()
    for case, trace in zip(ids, ordered, strict=True):
        alone = defaultdict(lambda: (0, 0), _declare_brute([trace]))
        for (t, a, b), confidence in rules.items():
            bound = {"a": a in trace, "b": b in trace, "ab": a in trace or b in trace}[constraints.BINARY[t][0]]
            if bound and not alone[t, a, b][1]:
                want.add((case, t, a, b, confidence))
    assert want
    assert {tuple(r) for r in constraints.declare_violations(log, 0.1, 0.8).collect()} == want


def test_late_events_move_add_and_withdraw_flags(spark):
    nodes = [{"node_id": f"p{i}", "node_kind": "place", "initial_tokens": int(i == 0), "final_tokens": int(i == 3)} for i in range(4)]
    nodes += [{"node_id": f"t{x}", "node_kind": "transition", "label": x} for x in "abc"]
    net = build_net("abc", nodes, [(f"p{i}", f"t{x}") for i, x in enumerate("abc")] + [(f"t{x}", f"p{i + 1}") for i, x in enumerate("abc")])
    start, folder = datetime(2024, 1, 1), scratch_dir(spark, "arrivals")
    places = scratch_dir(spark, "flags"), scratch_dir(spark, "stream")

    def arrive(*events):  # made-up events: case, activity, hour
        rows = [(h, case, a, start + timedelta(hours=h), None, "car", None, None, start, None) for case, a, h in events]
        spark.createDataFrame(rows, CLAIM_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        flags = run_first_deviations(spark, folder, net, *places).collect()
        return {r.case_id: (r.position, r.activity, r.seq) for r in flags}

    assert arrive(("late", "b", 2), ("moved", "a", 1), ("moved", "c", 3), ("fine", "a", 1)) == {"late": (0, "b", 2), "moved": (1, "c", 3)}
    assert arrive(("late", "a", 1), ("moved", "a", 2), ("fine", "c", 5)) == {"moved": (1, "a", 2), "fine": (1, "c", 5)}
    assert arrive(("fine", "b", 4), (None, "a", 1), ("moved", None, 1)) == {"moved": (1, "a", 2)}
