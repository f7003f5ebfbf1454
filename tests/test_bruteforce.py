"""Jobs without a SQL statement, checked against brute force on small logs built here."""

import os
from datetime import datetime, timedelta

import pytest

from tracemill.functions.log import cases
from tracemill.operators import conformance as conf
from tracemill.operators import constraints, ocel
from tracemill.plans import analyses
from tracemill.plans.orders import orders
from tracemill.sources.nets import build_net

T0 = datetime(2024, 1, 1)

# traces with repeats, a single-event case, a case with a tie on time and an unknown activity
TRACES = [
    ["a", "b", "c"], ["a", "b", "c"], ["a", "c", "b"], ["a", "b", "a", "b"], ["b", "a", "c", "c"],
    ["a"], ["c", "b"], ["a", "x", "b", "c"], ["a", "b", "b", "c", "a"],
]


def _log(spark, traces):
    rows = []
    for i, tr in enumerate(traces):
        for j, a in enumerate(tr):
            # events 1 and 2 of the fourth case share a time; seq keeps their order
            step = 0 if (i == 3 and j == 2) else j
            rows.append((f"c{i}", a, T0 + timedelta(days=i, hours=step), i * 100 + j))
    return spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq bigint")


def _declare_brute(traces):
    acts = sorted({a for t in traces for a in t})
    out = {}

    def add(key, active, ok):
        s, c = out.get(key, (0, 0))
        out[key] = (s + int(active), c + int(active and ok))

    for t in traces:
        pos = {a: [i for i, x in enumerate(t) if x == a] for a in acts}
        for a in acts:
            add(("existence", a, None), True, len(pos[a]) >= 1)
            add(("absence", a, None), True, len(pos[a]) == 0)
            add(("exactly_one", a, None), True, len(pos[a]) == 1)
            add(("init", a, None), True, t[0] == a)
        for a in acts:
            for b in acts:
                if a == b:
                    continue
                pa, pb = pos[a], pos[b]
                has_a, has_b = bool(pa), bool(pb)
                resp = has_a and has_b and pa[-1] < pb[-1]
                prec = has_a and has_b and pa[0] < pb[0]
                alt_resp = has_a and all(any(i < j < (pa[k + 1] if k + 1 < len(pa) else len(t)) for j in pb) for k, i in enumerate(pa))
                alt_prec = has_b and all(any((pb[k - 1] if k else -1) < i < j for i in pa) for k, j in enumerate(pb))
                ch_resp = has_a and all(i + 1 < len(t) and t[i + 1] == b for i in pa)
                ch_prec = has_b and all(j > 0 and t[j - 1] == a for j in pb)
                add(("responded_existence", a, b), has_a, has_b)
                add(("coexistence", a, b), has_a or has_b, has_a and has_b)
                add(("noncoexistence", a, b), has_a or has_b, not (has_a and has_b))
                add(("response", a, b), has_a, resp)
                add(("precedence", a, b), has_b, prec)
                add(("altresponse", a, b), has_a, alt_resp)
                add(("altprecedence", a, b), has_b, alt_prec)
                add(("chainresponse", a, b), has_a, ch_resp)
                add(("chainprecedence", a, b), has_b, ch_prec)
                add(("succession", a, b), has_a or has_b, resp and prec)
                add(("altsuccession", a, b), has_a or has_b, alt_resp and alt_prec)
                add(("chainsuccession", a, b), has_a or has_b, ch_resp and ch_prec)
                add(("nonsuccession", a, b), has_a, not (has_b and pa and pa[0] < pb[-1]))
                add(("nonchainsuccession", a, b), has_a, not any(i + 1 < len(t) and t[i + 1] == b for i in pa))
    return {k: v for k, v in out.items() if v[0] > 0}


def _ordered_traces(spark, log):
    return [list(r.variant) for r in cases(log).orderBy("case_id").collect()]


def test_declare_matches_brute_force(spark):
    log = _log(spark, TRACES)
    got = {(r.template, r.a, r.b): (r.support, r.confidence) for r in constraints.declare(log).collect()}
    assert got == _declare_brute(_ordered_traces(spark, log))


def _seq_net():
    nodes = [{"node_id": p, "node_kind": "place", "label": None, "initial_tokens": int(p == "p0"),
              "final_tokens": int(p == "p3")} for p in ("p0", "p1", "p2", "p3")]
    nodes += [{"node_id": f"t{x}", "node_kind": "transition", "label": x} for x in "abc"]
    arcs = [("p0", "ta"), ("ta", "p1"), ("p1", "tb"), ("tb", "p2"), ("p2", "tc"), ("tc", "p3")]
    return build_net("abc", nodes, arcs)


@pytest.mark.parametrize(
    "trace,cost,tokens",
    [
        (["a", "b", "c"], 0, (4, 4, 0, 0)),
        (["a", "c"], 1, (3, 3, 1, 1)),
        (["a", "b", "x", "c"], 1, (5, 5, 1, 1)),
        (["c", "b", "a"], 4, (4, 4, 2, 2)),
    ],
)
def test_replay_and_alignment_by_hand(spark, trace, cost, tokens):
    log = _log(spark, [trace])
    net = _seq_net()
    a = conf.alignment_cases(log, net).first()
    assert a.cost == cost
    assert a.fitness == pytest.approx(1 - cost / (len(trace) + 3))
    r = conf.token_replay_cases(log, net).first()
    assert (r.produced, r.consumed, r.missing, r.remaining) == tokens
    p, c, m, rem = tokens
    assert r.fitness == pytest.approx(0.5 * (1 - m / c) + 0.5 * (1 - rem / p))


def test_components_match_union_find(spark, data_root):
    o = orders(spark, os.path.join(data_root, "odd"))
    got = {r.object_id: r.component_id for r in ocel.object_components(o).collect()}
    parent = {x: x for x in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_event = {}
    for r in o.relations.select("event_id", "object_id").distinct().collect():
        by_event.setdefault(r.event_id, []).append(r.object_id)
    for objs in by_event.values():
        for x in objs[1:]:
            if x in parent and objs[0] in parent:
                a, b = find(x), find(objs[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = {}
    for x in got:
        members.setdefault(find(x), set()).add(x)
    for root, objs in members.items():
        assert {got[x] for x in objs} == {min(objs)}


def test_approximations_are_close(spark, data_root):
    from tracemill.plans.claims import claims

    log = claims(spark, os.path.join(data_root, "sf0.01"))
    exact_variants = cases(log).select("variant").distinct().count()
    approx = analyses.approx_variant_count(log).first()
    assert abs(approx.n_variants - exact_variants) <= 0.03 * exact_variants
    q = analyses.approx_duration_quantiles(log).first()
    durations = sorted(r[0] for r in cases(log).select("duration_s").collect())
    n = len(durations)
    for p, got in ((0.5, q.p50_s), (0.9, q.p90_s), (0.99, q.p99_s)):
        rank = sum(1 for d in durations if d <= got)
        assert abs(rank - p * n) <= n / 10_000 + 1


def test_roles_match_brute_force(spark):
    from tracemill.operators import org

    # made-up work log: three groups of people share three groups of activities; p9 does a bit of everything
    rows, seq = [], 0
    groups = {("register", "check"): ["p1", "p2"], ("assess", "calc", "approve"): ["p3", "p4", "p5"], ("pay",): ["p6"]}
    for day in range(6):
        for acts, people in groups.items():
            for k, a in enumerate(acts):
                for who in people:
                    seq += 1
                    rows.append((f"c{day}", a, T0 + timedelta(days=day, minutes=seq), seq, who))
        seq += 1
        rows.append((f"c{day}", "pay", T0 + timedelta(days=day, minutes=seq), seq, "p9"))
    rows.append(("c9", "check", T0, 10_000, None))
    log = spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq bigint, resource string")
    got = {}
    for r in org.organizational_roles(log).collect():
        got.setdefault(tuple(r.activities), {})[r.resource] = r.n_events
    # brute force: activity profiles, weighted Jaccard links, components, event counts per resource
    counts = {}
    for _, a, _, _, who in rows:
        if who is not None:
            counts.setdefault(a, {}).setdefault(who, 0)
            counts[a][who] += 1
    share = {a: {w: c / sum(p.values()) for w, c in p.items()} for a, p in counts.items()}
    acts = sorted(counts)
    parent = {a: a for a in acts}
    for i, a in enumerate(acts):
        for b in acts[i + 1:]:
            lo = sum(min(share[a].get(w, 0), share[b].get(w, 0)) for w in set(share[a]) | set(share[b]))
            hi = sum(max(share[a].get(w, 0), share[b].get(w, 0)) for w in set(share[a]) | set(share[b]))
            if lo / hi >= 0.65:
                ra, rb = parent[a], parent[b]
                for k in parent:
                    if parent[k] == rb:
                        parent[k] = ra
    roles = {}
    for a in acts:
        roles.setdefault(parent[a], []).append(a)
    want = {}
    for members in roles.values():
        per = {}
        for a in members:
            for w, c in counts[a].items():
                per[w] = per.get(w, 0) + c
        want[tuple(sorted(members))] = per
    assert got == want


def test_organizational_report_sections(spark, data_root):
    from tracemill.plans import analyses as plan

    rows = plan.organizational_analysis(spark, os.path.join(data_root, "sf0.001")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.section, []).append(r)
    assert set(by) <= {"handoff", "source", "sink", "role", "dominant"} and "handoff" in by and "role" in by
    assert sorted(r.rank for r in by["handoff"]) == list(range(1, len(by["handoff"]) + 1)) and len(by["handoff"]) <= 10
    counts = [r.n for r in sorted(by["handoff"], key=lambda r: r.rank)]
    assert counts == sorted(counts, reverse=True)
    assert len(by["role"]) <= 5 and all(r.activities for r in by["role"])
    assert all(r.share > 0.5 for r in by.get("dominant", []))
    # a resource is never both a pure source and a pure sink
    assert not {r.resource for r in by.get("source", [])} & {r.resource for r in by.get("sink", [])}


def test_declare_pruning_by_support_and_confidence(spark):
    log = _log(spark, TRACES)
    n = len(TRACES)
    brute = _declare_brute(_ordered_traces(spark, log))
    want = {k: v for k, v in brute.items() if v[0] / n >= 0.5 and v[1] / v[0] >= 0.9}
    got = {(r.template, r.a, r.b): (r.support, r.confidence) for r in constraints.declare(log, 0.5, 0.9).collect()}
    assert got == want
