"""The inductive miner on small logs whose model is known, and the models built from its trees."""

import time
from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tracemill.functions.cuts import tree_from_dfg
from tracemill.functions.tree import build_tree, tree_to_bpmn, tree_to_powl
from tracemill.operators import discovery, inductive

T0 = datetime(2024, 1, 1)


def _log(spark, traces):
    rows = []
    for i, tr in enumerate(traces):
        for j, a in enumerate(tr):
            rows.append((f"c{i:03d}", a, T0 + timedelta(days=i, hours=j), i * 100 + j))
    return spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq bigint")


def _shape(tree_df):
    rows = {r.node_id: (r.operator, r.label) for r in tree_df.collect()}

    def show(nid):
        op, label = rows[nid]
        kids = sorted((k for k in rows if k.rsplit(".", 1)[0] == nid and k.count(".") == nid.count(".") + 1),
                      key=lambda k: int(k.rsplit(".", 1)[1]))
        if op == "activity":
            return label
        if op == "tau":
            return "tau"
        return f"{op}({', '.join(show(k) for k in kids)})"

    return show("0")


SEQ_AND_XOR = [list("abcd"), list("acbd"), list("abce"), list("acbe")] * 3


def test_sequence_parallel_choice(spark):
    tree = inductive.discover_log_tree(_log(spark, SEQ_AND_XOR))
    assert _shape(tree) == "seq(a, and(b, c), xor(d, e))"


def test_loop_and_optional(spark):
    traces = [["a", "b"], ["a", "b", "c", "b"], ["a", "b", "c", "b", "c", "b"], ["a", "b", "d"]]
    tree = inductive.discover_log_tree(_log(spark, traces))
    assert _shape(tree) == "seq(a, loop(b, c), xor(tau, d))"


def test_row_order_and_partitioning_do_not_change_the_tree(spark):
    log = _log(spark, SEQ_AND_XOR + [["a", "x"], ["a", "b", "b", "c", "d"]])
    one = _shape(inductive.discover_log_tree(log))
    two = _shape(inductive.discover_log_tree(log.repartition(7, "activity").orderBy(F.rand(3))))
    assert one == two


def test_noise_filters_rare_behaviour(spark):
    traces = [list("ab")] * 40 + [list("a")] * 2
    assert _shape(inductive.discover_log_tree(_log(spark, traces), noise=0.2)) == "seq(a, b)"
    assert _shape(inductive.discover_log_tree(_log(spark, traces), noise=0.0)) == "seq(a, xor(tau, b))"


def test_several_models_in_one_run(spark):
    a = _log(spark, SEQ_AND_XOR).withColumn("model_id", F.lit("m1"))
    b = _log(spark, [["p", "q"]] * 3).withColumn("model_id", F.lit("m2"))
    packed = a.unionByName(b).groupBy("model_id", "case_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ts", "seq", "activity"))), lambda e: e["activity"]).alias("variant")
    )
    weighted = packed.groupBy("model_id", "variant").agg(F.count(F.lit(1)).alias("n_cases"))
    trees = inductive.collect_trees(inductive.discover_tree(weighted))
    assert sorted(trees) == ["m1", "m2"]
    assert [c.label for c in trees["m2"].children] == ["p", "q"]


def test_tree_from_dfg_matches_on_a_clean_graph():
    edges = {("a", "b"): 6, ("a", "c"): 6, ("b", "c"): 3, ("c", "b"): 3, ("b", "d"): 3, ("c", "d"): 3,
             ("b", "e"): 3, ("c", "e"): 3}
    rows = tree_from_dfg(edges, {"a": 12}, {"d": 6, "e": 6})
    tree = build_tree(rows)
    assert tree.operator == "seq"
    assert [c.operator for c in tree.children] == ["activity", "and", "xor"]


def test_bpmn_and_powl_from_a_tree():
    rows = [("0", "seq", None), ("0.0", "activity", "a"), ("0.1", "and", None), ("0.1.0", "activity", "b"),
            ("0.1.1", "activity", "c"), ("0.2", "xor", None), ("0.2.0", "tau", None), ("0.2.1", "activity", "d")]
    tree = build_tree(rows)
    bpmn = tree_to_bpmn(tree)
    kinds = [r[0] for r in bpmn]
    assert kinds.count("task") == 4
    assert kinds.count("parallel_gateway") == 2 and kinds.count("exclusive_gateway") == 2
    nodes, orders = tree_to_powl(tree)
    assert nodes[0][2] == "partial_order"
    # a precedes both concurrent activities, which both precede the choice
    assert set(orders) == {("0", "0.0", "0.1.0"), ("0", "0.0", "0.1.1"), ("0", "0.1.0", "0.2"), ("0", "0.1.1", "0.2")}


def test_partly_ordered_steps_get_their_order(spark):
    """c needs a, d needs both a and b: no nesting of sequences and concurrent parts says so."""
    needs = {("a", "c"), ("a", "d"), ("b", "d")}
    traces = [t for t in permutations("abcd") if all(t.index(x) < t.index(y) for x, y in needs)]
    log = _log(spark, [["s", *t] for t in traces])
    follows = {(r.source, r.target): r.n_cases for r in discovery.eventually_follows(log).collect()}
    assert follows == {(x, y): n for x in "sabcd" for y in "sabcd" if (n := sum(("s", *t).index(x) < ("s", *t).index(y) for t in traces))}
    nodes, orders = tree_to_powl(inductive.collect_trees(inductive.discover_log_tree(log))["log"], set(follows))
    label = {node: label for node, _, _, label in nodes}
    assert {(label[x], label[y]) for _, x, y in orders} == needs | {("s", "a"), ("s", "b")}


def test_bad_noise_raises(spark):
    with pytest.raises(ValueError):
        inductive.discover_log_tree(_log(spark, [["a"]]), noise=1.5)


@pytest.mark.parametrize("algorithm", ["inductive", "heuristics", "alpha"])
def test_discovered_nets_round_trip_through_the_stored_layout(spark, algorithm):
    from tracemill.operators import conformance as conf
    from tracemill.operators.nets import discover_petri_net, net_layout
    from tracemill.sources.nets import collect_nets

    log = _log(spark, [list("abcd"), list("acbd"), list("abce"), list("acbe")] * 3)
    nets = collect_nets(*net_layout(discover_petri_net(log, algorithm)))
    replay = conf.token_replay_cases(log, nets[algorithm])
    assert replay.where(~F.col("is_fit")).count() == 0


def test_few_variants_are_dealt_over_the_cores(spark, monkeypatch):
    tasks, split = [], inductive.split_open
    monkeypatch.setattr(inductive, "split_open", lambda nodes, *rest: tasks.append(nodes.rdd.getNumPartitions()) or split(nodes, *rest))
    rows = [("m", ["A", *["B", "D"] * n, "C"], 1) for n in range(1, 60)]
    inductive.discover_tree(spark.createDataFrame(rows, "model_id string, variant array<string>, n_cases long"))
    assert len(tasks) > 1 and tasks[1] > 1


@pytest.mark.parametrize(("mode", "places", "expected"), [
    ("loop", {"a": 0, "b": 1}, {("0.0", "a"): 80_001, ("0.1", "b"): 80_000}),
    ("restart", {"a": 0, "b": 1}, {("0.0", "ab"): 80_000, ("0.0", "a"): 1}),
])
def test_very_long_traces_are_cut_in_time_that_grows_with_their_length(spark, mode, places, expected):
    nodes = spark.sql("SELECT 'm' AS model_id, '0' AS node_id, concat(flatten(array_repeat(array('a', 'b'), 80000)), array('a')) AS variant, 1L AS n_cases")
    assign = spark.createDataFrame([("m", "0", mode, 2, "", places)], "model_id string, node_id string, mode string, n_children int, prefix string, assign map<string,int>")
    begin = time.monotonic()
    found = {(r.node_id, "".join(r.variant)): r.n_cases for r in inductive.split_open(nodes, assign, 2).collect()}
    assert found == expected and time.monotonic() - begin < 30


def test_graphs_without_an_activity_take_time_that_grows_with_the_trace(spark):
    nodes = spark.sql("SELECT 'm' AS model_id, '0' AS node_id, '' AS prefix, flatten(array_repeat(array('a', 'b', 'c'), 40000)) AS variant, 1L AS n_cases")
    begin = time.monotonic()
    found = {(r.kind, r.a, r.b): r.n for r in inductive.graphs_without(nodes).where("gone = 'b'").collect()}
    assert found == {("edge", "a", "b"): -40_000, ("edge", "b", "c"): -40_000, ("edge", "a", "c"): 40_000}
    assert time.monotonic() - begin < 30
