"""Inductive miner as a level-by-level Spark job.

All open nodes of the process tree live in one table
``(model_id, node_id, variant, n_cases)``: the sublog of every node, compressed
to weighted variants. Each round

1. aggregates, per open node, the directly-follows graph, start and end
   counts, activity counts and empty traces (partial aggregations; their size
   is bounded by nodes x activities squared, never by the log);
2. decides a cut per node with ``applyInPandas`` on that small graph
   (:mod:`tracemill.functions.cuts`); nodes without a cut get a second look at
   their graphs without each activity;
3. joins the per-node activity-to-child map back to the variants and splits
   every variant with array functions into its children's sub-traces;
4. regroups the sub-traces into weighted variants of the children and stores
   them, dealt evenly over the cores, which ends the lineage.

Rounds equal the depth of the tree. Several models (one per ``model_id``, for
example one per object type) are mined in the same rounds. Node ids are paths
(``0``, ``0.1``, ``0.1.0``), so a result is deterministic and the parent and
position of a node follow from its id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.functions.cuts import Decision, NodeStats, decide, decide_stuck, tree_from_dfg
from tracemill.functions.log import variants as log_variants
from tracemill.functions.tree import MAX_TREE_NODES, TreeNode, build_tree, net_rows, tree_to_bpmn, tree_to_net, tree_to_powl
from tracemill.session import Scratch, ship_package

MODEL = "model_id"
NODE = "node_id"
TREE_SCHEMA = "model_id string, node_id string, operator string, label string"
DECISION_SCHEMA = (
    "row_kind string, model_id string, node_id string, operator string, label string, "
    "mode string, n_children int, activity string, child_index int, prefix string"
)
BROADCAST_LIMIT = 200_000


def node_stats(open_nodes: DataFrame) -> DataFrame:
    """Long table of every open node's aggregates: traces, activities, edges, starts, ends.

    Each weighted variant emits its contributions as one array of items
    ``(kind, a, b, n, n2, n3)``, exploded once and summed in a single
    aggregation (partial, then one shuffle on the node and item key).
    """
    v, w = F.col("variant"), F.col("n_cases")
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("string")

    def item(kind, a, b, n, n2=zero, n3=zero):
        return F.struct(
            F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"),
            n.cast("bigint").alias("n"), n2.cast("bigint").alias("n2"), n3.cast("bigint").alias("n3"),
        )

    def times(x):
        return F.size(F.filter(v, lambda y: y == x))

    trace = F.array(
        item("traces", none, none, F.when(F.size(v) > 0, w).otherwise(0), F.when(F.size(v) == 0, w).otherwise(0))
    )
    acts = F.transform(
        F.array_distinct(v),
        lambda x: item("act", x, none, w * times(x), w, F.when(times(x) == 1, w).otherwise(0)),
    )
    item_type = "array<struct<kind:string,a:string,b:string,n:bigint,n2:bigint,n3:bigint>>"
    edges = F.when(
        F.size(v) > 1,
        F.transform(
            F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b")),
            lambda p: item("edge", p["a"], p["b"], w),
        ),
    ).otherwise(F.array().cast(item_type))
    bounds = F.when(
        F.size(v) > 0,
        F.array(item("start", F.element_at(v, 1), none, w), item("end", F.element_at(v, -1), none, w)),
    ).otherwise(F.array().cast(item_type))
    items = open_nodes.select(MODEL, NODE, F.explode(F.concat(trace, acts, edges, bounds)).alias("i"))
    return items.groupBy(MODEL, NODE, F.col("i.kind").alias("kind"), F.col("i.a").alias("a"), F.col("i.b").alias("b")).agg(
        F.sum("i.n").alias("n"), F.sum("i.n2").alias("n2"), F.sum("i.n3").alias("n3")
    )


def stats_from_rows(pdf: pd.DataFrame) -> NodeStats:
    st = NodeStats()
    for kind, a, b, n, n2, n3 in pdf[["kind", "a", "b", "n", "n2", "n3"]].itertuples(index=False, name=None):
        if kind == "traces":
            st.n_traces, st.n_empty = int(n), int(n2)
        elif kind == "act":
            st.occurrences[a], st.containing[a], st.once[a] = int(n), int(n2), int(n3)
        elif kind == "edge":
            st.edges[(a, b)] = int(n)
        elif kind == "start":
            st.starts[a] = int(n)
        else:
            st.ends[a] = int(n)
    return st


def _decision_rows(model: str, node: str, d: Decision, prefix: str = "") -> pd.DataFrame:
    """Rows of a decision on the sublog of an open node; ``prefix`` leads from it to the tree node that is decided."""
    path = f"{node}.{prefix}" if prefix else node
    if d.mode == "stuck":
        rows = [("stuck", model, node, None, None, d.mode, 0, None, None, prefix)]
    else:
        rows = [("node", model, path, d.operator, d.label, d.mode, len(d.parts), None, None, prefix)]
    for rel, op, label in d.terminal:
        rows.append(("node", model, f"{path}.{rel}", op, label, "none", 0, None, None, prefix))
    if d.mode not in ("none", "stuck"):
        for i, part in enumerate(d.parts):
            for a in part:
                rows.append(("assign", model, node, d.operator, None, d.mode, len(d.parts), a, i, prefix))
        rows.append(("assign", model, node, d.operator, None, d.mode, len(d.parts), None, -1, prefix))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in DECISION_SCHEMA.split(", ")])


def _decider(noise: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        model, node, stats = pdf[MODEL].iloc[0], pdf[NODE].iloc[0], stats_from_rows(pdf)
        d = decide(stats, noise)
        if d.mode != "skip":
            return _decision_rows(model, node, d)
        # the traces that are not empty have the same graph, so their part is decided at once
        inner = _decision_rows(model, node, decide(replace(stats, n_empty=0), noise), "1")
        return pd.concat([_decision_rows(model, node, replace(d, mode="none")), inner])

    return run


def graphs_without(open_nodes: DataFrame) -> DataFrame:
    """The graph of each node, and what taking out one activity ``gone`` changes in it.

    Rows ``(model_id, node_id, prefix, gone, kind, a, b, n)`` of edges, starts and ends; ``gone`` is null for the whole
    graph. A variant without an activity changes nothing, so it counts only for those that it has.
    """
    v, w = F.col("variant"), F.col("n_cases").cast("bigint")
    none = F.lit(None).cast("string")

    def items(gone, x, n):
        item = lambda kind, a, b: F.struct(gone.alias("gone"), F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"), n.alias("n"))
        edges = F.transform(F.sequence(F.lit(1), F.size(x) - 1), lambda i: item("edge", F.get(x, i - 1), F.get(x, i)))
        ends = F.array(item("start", F.get(x, F.lit(0)), none), item("end", F.element_at(x, -1), none))
        return F.when(F.size(x) > 1, F.concat(edges, ends)).when(F.size(x) == 1, ends).otherwise(F.array().cast("array<struct<gone:string,kind:string,a:string,b:string,n:bigint>>"))

    def shorter(a):
        # bound to a lambda's argument, the trace without the activity is made once and not for each of its events
        return F.get(F.transform(F.array(F.filter(v, lambda x: x != a)), lambda x: items(a, x, w)), F.lit(0))

    changes = F.flatten(F.transform(F.array_distinct(v), lambda a: F.concat(shorter(a), items(a, v, -w))))
    rows = open_nodes.where(F.size(v) > 0).select(MODEL, NODE, "prefix", F.explode(F.concat(items(none, v, w), changes)).alias("i"))
    return rows.groupBy(MODEL, NODE, "prefix", "i.gone", "i.kind", "i.a", "i.b").agg(F.sum("i.n").alias("n")).where(F.col("n") != 0)


def _unsticker(noise: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        whole, changes = NodeStats(), {}
        for gone, kind, a, b, n in pdf[["gone", "kind", "a", "b", "n"]].itertuples(index=False, name=None):
            if gone is None:
                {"edge": whole.edges, "start": whole.starts, "end": whole.ends}[kind][(a, b) if kind == "edge" else a] = int(n)
            else:
                changes.setdefault(gone, []).append((kind, (a, b) if kind == "edge" else a, int(n)))
        without = {}
        for gone, items in changes.items():
            graph = {"edge": dict(whole.edges), "start": dict(whole.starts), "end": dict(whole.ends)}
            for kind, key, n in items:
                graph[kind][key] = graph[kind].get(key, 0) + n
            edges, starts, ends = ({key: n for key, n in graph[kind].items() if n} for kind in ("edge", "start", "end"))
            without[gone] = NodeStats(edges=edges, starts=starts, ends=ends)
        return _decision_rows(pdf[MODEL].iloc[0], pdf[NODE].iloc[0], decide_stuck(whole, without, noise), pdf["prefix"].iloc[0])

    return run


def _runs(v: F.Column, breaks: Callable[[F.Column, F.Column], F.Column], child: Callable[[F.Column], F.Column]) -> F.Column:
    """A trace cut before each event that breaks with the one before it: array of (child index, sub-trace).

    The places of the cuts are found first and bound to a lambda's argument, so the work grows with the trace's length.
    """
    inner = F.filter(F.sequence(F.lit(0), F.size(v) - 1), lambda i: (i > 0) & breaks(F.get(v, i), F.get(v, F.greatest(i - 1, F.lit(0)))))
    cuts = F.array(F.concat(F.array(F.lit(0)), inner, F.array(F.size(v))))

    def run(at: F.Column, j: F.Column) -> F.Column:
        start, size = F.get(at, j), F.get(at, j + 1) - F.get(at, j)
        return F.struct(child(F.get(v, start)).alias("ci"), F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.get(v, start + i)).alias("sub"))

    return F.get(F.transform(cuts, lambda at: F.transform(F.sequence(F.lit(0), F.size(at) - 2), lambda j: run(at, j))), F.lit(0))


def _pieces() -> F.Column:
    """Per variant row: array of (child index, sub-trace) according to the node's split mode."""
    v, m, k = F.col("variant"), F.col("assign"), F.col("n_children")

    def part_of(x):
        return F.try_element_at(m, x)

    def only(i):
        return F.filter(v, lambda x: part_of(x) == i)

    project = F.transform(F.sequence(F.lit(0), k - 1), lambda i: F.struct(i.alias("ci"), only(i).alias("sub")))
    counts = F.transform(F.sequence(F.lit(0), k - 1), lambda i: F.size(only(i)))
    best = F.array_position(counts, F.array_max(counts)).cast("int") - 1
    xor = F.array(F.struct(best.alias("ci"), only(best).alias("sub")))
    # runs of body (tag 0) and redo (tag 1) events, in order
    tag = lambda x: F.when(part_of(x) == 0, 0).otherwise(1)
    runs = _runs(v, lambda x, before: tag(x) != tag(before), tag)
    empty_body = F.array(F.struct(F.lit(0).alias("ci"), F.array().cast("array<string>").alias("sub")))
    no_piece = F.array().cast("array<struct<ci:int,sub:array<string>>>")
    first, last = tag(F.get(v, F.lit(0))), tag(F.element_at(v, -1))
    loop = F.concat(
        F.when(first == 1, empty_body).otherwise(no_piece),
        runs,
        F.when(last == 1, empty_body).otherwise(no_piece),
    )
    # a new run begins at an activity that starts runs (0 or 2) behind one that ends them (1 or 2)
    restart = _runs(v, lambda x, before: F.coalesce(part_of(x).isin(0, 2) & part_of(before).isin(1, 2), F.lit(False)), lambda x: F.lit(0))
    mode = F.col("mode")
    return (
        F.when(mode == "project", project)
        .when(mode == "xor", xor)
        .when(mode == "loop", loop)
        .when(mode == "restart", restart)
    )


def split_open(open_nodes: DataFrame, assign: DataFrame, n_entries: int) -> DataFrame:
    """The children's weighted sub-variants, regrouped.

    The per-node activity maps are broadcast when their total entry count is
    at most ``BROADCAST_LIMIT``; larger maps are joined with a shuffle.
    """
    side = F.broadcast(assign) if n_entries <= BROADCAST_LIMIT else assign
    j = open_nodes.where(F.size("variant") > 0).join(side, [MODEL, NODE])
    exploded = j.select(MODEL, NODE, "prefix", "n_cases", F.explode(_pieces()).alias("p"))
    return exploded.groupBy(
        MODEL, F.concat_ws(".", NODE, F.nullif("prefix", F.lit("")), F.col("p.ci").cast("string")).alias(NODE), F.col("p.sub").alias("variant")
    ).agg(F.sum("n_cases").alias("n_cases"))


def discover_tree(weighted: DataFrame, noise: float = 0.0, max_rounds: int | None = None) -> DataFrame:
    """Process trees of weighted variants ``(model_id, variant, n_cases)``.

    Returns ``(model_id, node_id, parent_id, child_index, operator, label)``;
    ``operator`` is tau, activity, xor, seq, and or loop, ``label`` the activity
    of a leaf. Each round is a few small jobs; every round's open sublogs and
    the finished tree are stored under the session's checkpoint folder.
    """
    if not 0.0 <= noise <= 1.0:
        raise ValueError("noise threshold must lie in [0, 1]")
    spark = weighted.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "open-nodes")

    def store(nodes: DataFrame) -> DataFrame:
        # few bytes, much work: left to itself, Spark would give a small table's variants to one task
        return scratch.store(nodes.repartition(spark.sparkContext.defaultParallelism, NODE, "variant"))

    open_nodes = store(weighted.select(MODEL, F.lit("0").alias(NODE), "variant", "n_cases"))
    decided: list[DataFrame] = []
    held: list[DataFrame] = []
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"process tree deeper than {max_rounds} levels")
        # the round's decisions are tiny; they are kept in memory and recomputed
        # from the stored open nodes if an executor is lost
        decisions = (
            node_stats(open_nodes).groupBy(MODEL, NODE).applyInPandas(_decider(noise), DECISION_SCHEMA).persist()
        )
        held.append(decisions)
        stuck = decisions.where(F.col("row_kind") == "stuck").select(MODEL, NODE, "prefix")
        if not stuck.isEmpty():
            graphs = graphs_without(open_nodes.join(stuck, [MODEL, NODE]))
            found = graphs.groupBy(MODEL, NODE).applyInPandas(_unsticker(noise), DECISION_SCHEMA)
            decisions = decisions.where(F.col("row_kind") != "stuck").unionByName(found).repartition(NODE).persist()
            held.append(decisions)
        decided.append(decisions.where(F.col("row_kind") == "node").select(MODEL, NODE, "operator", "label"))
        assign = (
            decisions.where(F.col("row_kind") == "assign")
            .groupBy(MODEL, NODE, "mode", "n_children", "prefix")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.when(F.col("activity").isNotNull(), F.struct("activity", "child_index")))
                ).alias("assign")
            )
        ).persist()
        held.append(assign)
        size = assign.agg(F.count(F.lit(1)).alias("nodes"), F.sum(F.size("assign")).alias("entries")).first()
        if size["nodes"] == 0:
            break
        open_nodes = store(split_open(open_nodes, assign, int(size["entries"] or 0)))
    tree = decided[0]
    for part in decided[1:]:
        tree = tree.unionByName(part)
    tree = scratch.store(tree)
    for df in held:
        df.unpersist()
    scratch.keep_last(1)
    parent = F.regexp_extract(F.col(NODE), r"^(.*)\.\d+$", 1)
    return tree.select(
        MODEL,
        NODE,
        F.when(parent == "", F.lit(None)).otherwise(parent).alias("parent_id"),
        F.when(parent == "", F.lit(None)).otherwise(F.regexp_extract(F.col(NODE), r"(\d+)$", 1).cast("int")).alias(
            "child_index"
        ),
        "operator",
        "label",
    )


def discover_log_tree(log: DataFrame, noise: float = 0.0, model_id: str = "log") -> DataFrame:
    """The process tree of a flat event log (one model)."""
    v = log_variants(log).select(F.lit(model_id).alias(MODEL), "variant", "n_cases")
    return discover_tree(v, noise)


# ---------------------------------------------------------------- models from trees


def collect_trees(tree: DataFrame) -> dict[str, TreeNode]:
    """Collect discovered trees (checked against the size limit) keyed by model id."""
    found = tree.select(MODEL, NODE, "operator", "label").limit(MAX_TREE_NODES + 1).collect()
    if len(found) > MAX_TREE_NODES:
        raise ValueError(f"more than {MAX_TREE_NODES} tree nodes")
    rows: dict[str, list] = {}
    for r in found:
        rows.setdefault(r[MODEL], []).append((r[NODE], r["operator"], r["label"]))
    return {m: build_tree(v) for m, v in rows.items()}


NET_SCHEMA = (
    "model_id string, element string, element_id string, label string, source_id string, target_id string, "
    "initial_tokens bigint, final_tokens bigint"
)


def nets_frame(spark, trees: dict[str, TreeNode]) -> tuple[DataFrame, dict]:
    """Petri nets of the trees as one table, with the in-memory nets for replay."""
    nets = {m: tree_to_net(t, m) for m, t in sorted(trees.items())}
    rows = [(m, *r) for m, net in nets.items() for r in net_rows(net)]
    return spark.createDataFrame(rows, NET_SCHEMA), nets


def with_element_counts(df: DataFrame, kinds: dict[str, list[str]], keys: tuple[str, ...] = (MODEL,)) -> DataFrame:
    """Add, per model, the number of elements of each named group of element kinds."""
    counts = df.groupBy(*keys).agg(
        *[F.count(F.when(F.col("element").isin(v), 1)).alias(name) for name, v in kinds.items()]
    )
    return df.join(counts, list(keys))


def bpmn_frame(spark, trees: dict[str, TreeNode]) -> DataFrame:
    rows = [(m, *r) for m, t in sorted(trees.items()) for r in tree_to_bpmn(t)]
    return spark.createDataFrame(
        rows, "model_id string, element string, element_id string, label string, source_id string, target_id string"
    )


def powl_frame(spark, trees: dict[str, TreeNode], follows: set[tuple[str, str]] | None = None) -> DataFrame:
    """Partially ordered models of the trees; ``follows`` refines their order (see :func:`tree_to_powl`)."""
    rows = []
    for m, t in sorted(trees.items()):
        nodes, orders = tree_to_powl(t, follows)
        rows += [(m, "node", nid, parent, op, label, None, None) for nid, parent, op, label in nodes]
        rows += [(m, "order", None, parent, None, None, a, b) for parent, a, b in orders]
    return spark.createDataFrame(
        rows,
        "model_id string, row_kind string, node_id string, parent_id string, operator string, label string, "
        "before_id string, after_id string",
    )


# ---------------------------------------------------------------- mining from directly-follows graphs


def _dfg_miner(max_nodes: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        model = pdf[MODEL].iloc[0]
        edges, starts, ends = {}, {}, {}
        for kind, a, b, n in pdf[["kind", "a", "b", "n"]].itertuples(index=False, name=None):
            if kind == "edge":
                edges[(a, b)] = int(n)
            elif kind == "start":
                starts[a] = int(n)
            elif kind == "end":
                ends[a] = int(n)
        rows = tree_from_dfg(edges, starts, ends, max_nodes)
        return pd.DataFrame([(model, *r) for r in rows], columns=[MODEL, NODE, "operator", "label"])

    return run


def discover_trees_from_dfg(graph: DataFrame) -> DataFrame:
    """Process trees from directly-follows graphs ``(model_id, kind, a, b, n)``.

    ``kind`` is edge (a -> b), start or end (activity a); each model's graph is
    mined in one group, its size bounded by the activity alphabet.
    """
    ship_package(graph.sparkSession)
    return graph.groupBy(MODEL).applyInPandas(_dfg_miner(MAX_TREE_NODES), TREE_SCHEMA)
