"""Comparisons of nets, groups, filters and variants against brute force and against the jobs they sum up."""

import os
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tracemill.operators import conformance as conf
from tracemill.operators import constraints, discovery
from tracemill.plans import analyses, claims, conformance, orders
from tracemill.sources.nets import build_net

# repeats, a single event, an activity that only one case has
TRACES = ["abc", "abc", "acb", "abab", "bacc", "a", "cb", "axbc", "abbca", "abc", "acbacb"]


@pytest.fixture(scope="module")
def log(spark):
    start = datetime(2024, 1, 1)
    rows = [(f"c{i:02}", a, start + timedelta(days=i, hours=j), 100 * i + j) for i, trace in enumerate(TRACES) for j, a in enumerate(trace)]
    return spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq bigint")


def test_partial_order_variants_are_what_swaps_reach(log):
    apart = {tuple(r) for r in discovery.concurrent_pairs(log).collect()}
    assert apart == {(a, b) for a, b in apart if (b, a) in apart} and apart

    def reachable(trace):
        found, todo = {trace}, [trace]
        while todo:
            t = todo.pop()
            swaps = {t[:i] + t[i + 1] + t[i] + t[i + 2 :] for i in range(len(t) - 1) if (t[i], t[i + 1]) in apart} - found
            found |= swaps
            todo += swaps
        return found

    groups = [sorted(g) for _, g in groupby(sorted(TRACES, key=lambda t: min(reachable(t))), key=lambda t: min(reachable(t)))]
    want = sorted((min(g), len(set(g)), len(g)) for g in groups)
    got = sorted(("".join(r["variant"]), r["n_variants"], r["n_cases"]) for r in discovery.partial_order_variants(log).collect())
    assert got == want


@pytest.mark.parametrize("noise", [0.0, 0.2, 0.5])
def test_skeleton_violations(log, noise):
    skeleton = constraints.log_skeleton(log, noise)
    rules = [tuple(r) for r in skeleton.collect()]
    want = set()
    for i, t in enumerate(TRACES):
        for relation, a, b, _ in rules:
            if relation != "activ_freq" and a in t:
                holds = {
                    "equivalence": t.count(a) == t.count(b),
                    "always_after": t.rfind(a) < t.rfind(b),
                    "always_before": b in t and t.find(b) < t.find(a),
                    "directly_follows": a + b in t,
                    "never_together": b not in t,
                }
                want |= set() if holds[relation] else {(f"c{i:02}", relation, a, b, t.count(a))}
        for a in "abcx":
            if t.count(a) not in {n for relation, x, _, n in rules if relation == "activ_freq" and x == a}:
                want.add((f"c{i:02}", "activ_freq", a, None, t.count(a)))
    got = [tuple(r) for r in constraints.skeleton_violations(log, skeleton).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert bool(want) == (noise > 0)


def test_precision_counts_what_the_net_allows(log):
    nodes = [{"node_id": "p", "node_kind": "place", "initial_tokens": 1, "final_tokens": 0}, {"node_id": "q", "node_kind": "place", "initial_tokens": 0, "final_tokens": 1}]
    nodes = [n | {"label": None} for n in nodes] + [{"node_id": x, "node_kind": "transition", "label": x if x in "abz" else None} for x in ("a", "b", "z", "back")]
    # a, then b or z any number of times, by a silent way back
    net = build_net("loop", nodes, [("p", "a"), ("a", "q"), ("q", "back"), ("back", "p"), ("p", "b"), ("b", "q"), ("p", "z"), ("z", "q")])
    beginnings = {t[:i] for t in TRACES for i in range(len(t) + 1) if set(t[:i]) <= set("ab")}
    weight = {p: sum(t.startswith(p) for t in TRACES) for p in beginnings}
    seen = sum(w * sum(any(t.startswith(p + x) for t in TRACES) for x in "abz") for p, w in weight.items())
    row = conf.net_precision(log, net).first()
    assert (row["n_allowed"], row["n_seen"]) == (3 * sum(weight.values()), seen)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_discovered_net_replays_every_case(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = conformance.token_replay_discovered(spark, data_dir).collect()
    assert len(rows) == claims.claims(spark, data_dir).select("case_id").distinct().count()
    assert all(r["is_fit"] and r["produced"] == r["consumed"] > 0 for r in rows)


def test_business_lines_agree_with_alignments(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    lines = claims.claims(spark, data_dir).select("case_id", "line_of_business").dropna().distinct().toPandas()
    aligned = conformance.alignment_fitness(spark, data_dir).where("net_id = 'claims_normative'").toPandas()
    want = lines.merge(aligned, on="case_id").groupby("line_of_business").agg(n_cases=("case_id", "size"), n_events=("n_events", "sum"), fitness=("fitness", "mean"))
    got = analyses.compare_business_lines(spark, data_dir).toPandas().set_index("line_of_business").loc[want.index]
    assert got["n_cases"].tolist() == want["n_cases"].tolist() and got["n_events"].tolist() == want["n_events"].tolist()
    assert got["mean_fitness"].tolist() == pytest.approx(want["fitness"].tolist())


def test_filter_impact_agrees_with_the_filters(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = orders.ocel_filter_impact(spark, data_dir).collect()
    assert len(rows) == 8 and len({(r["events_before"], r["objects_before"]) for r in rows}) == 1
    for r in rows:
        kept = getattr(orders, r["filter"])(spark, data_dir).toPandas()
        assert (r["events_after"], r["objects_after"]) == (kept["event_id"].nunique(), kept["object_id"].nunique()), r["filter"]
