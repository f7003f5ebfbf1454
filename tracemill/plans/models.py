"""Model and constraint discovery jobs over the claim log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.functions.log import one_row_join
from tracemill.operators import constraints, inductive
from tracemill.operators.discovery import eventually_follows
from tracemill.plans.claims import CLAIM_LOG_SQL, claims

CLAIM_MODEL = "claims"


def log_skeleton(spark, data_dir) -> DataFrame:
    """Log-skeleton constraints holding in every case (noise 0)."""
    return constraints.log_skeleton(claims(spark, data_dir))


def log_skeleton_violations(spark, data_dir) -> DataFrame:
    """Claim cases that break a constraint which four in five cases keep."""
    log = claims(spark, data_dir)
    return constraints.skeleton_violations(log, constraints.log_skeleton(log, 0.2))


def declare_constraints(spark, data_dir) -> DataFrame:
    """Declare constraints with support and confidence over eighteen templates."""
    return constraints.declare(claims(spark, data_dir))


def declare_violations(spark, data_dir) -> DataFrame:
    """Claim cases that break a rule on the order of activities which nine in ten cases keep."""
    return constraints.declare_violations(claims(spark, data_dir))


def alpha_places(spark, data_dir) -> DataFrame:
    """Places of the alpha-algorithm net: maximal pairs of activity sets, plus source and sink."""
    return constraints.alpha_places(claims(spark, data_dir))


def heuristics_petri_net(spark, data_dir) -> DataFrame:
    """The heuristics-miner Petri net of the claim log (dependency 0.5, parallelism 0.65)."""
    return constraints.heuristics_petri_net(claims(spark, data_dir))


def alpha_petri_net(spark, data_dir) -> DataFrame:
    """The alpha-algorithm Petri net of the claim log: places, transitions and arcs with their counts."""
    return constraints.alpha_petri_net(claims(spark, data_dir))


# Log skeleton in SQL, case by case (every case, not every variant).
LOG_SKELETON_SQL = f"""WITH {CLAIM_LOG_SQL},
p AS (SELECT case_id, activity, row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS pos FROM log),
per AS (SELECT case_id, activity, count(*) AS cnt, min(pos) AS f, max(pos) AS l FROM p GROUP BY 1, 2),
acts AS (SELECT DISTINCT activity FROM log),
nw AS (SELECT activity, count(*) AS n_with FROM per GROUP BY 1),
dfp AS (SELECT DISTINCT x.case_id, x.activity AS a, y.activity AS b FROM p x JOIN p y
        ON x.case_id = y.case_id AND y.pos = x.pos + 1 AND x.activity <> y.activity),
bo AS (SELECT x.activity AS a, y.activity AS b, count(*) AS n_both,
                count(*) FILTER (WHERE x.cnt = y.cnt) AS n_eq, count(*) FILTER (WHERE x.l < y.l) AS n_after,
                count(*) FILTER (WHERE y.f < x.f) AS n_before, count(d.case_id) AS n_df
         FROM per x JOIN per y ON x.case_id = y.case_id AND x.activity <> y.activity
         LEFT JOIN dfp d ON d.case_id = x.case_id AND d.a = x.activity AND d.b = y.activity
         GROUP BY 1, 2),
h AS (SELECT bo.*, nw.n_with FROM bo JOIN nw ON nw.activity = bo.a)
SELECT 'equivalence' AS relation, a, b, CAST(NULL AS BIGINT) AS n FROM h WHERE n_eq = n_with
UNION ALL SELECT 'always_after', a, b, NULL FROM h WHERE n_after = n_with
UNION ALL SELECT 'always_before', a, b, NULL FROM h WHERE n_before = n_with
UNION ALL SELECT 'directly_follows', a, b, NULL FROM h WHERE n_df = n_with
UNION ALL SELECT 'never_together', x.activity, y.activity, NULL FROM acts x JOIN acts y ON x.activity <> y.activity
          WHERE NOT EXISTS (SELECT 1 FROM bo WHERE bo.a = x.activity AND bo.b = y.activity)
UNION ALL SELECT DISTINCT 'activ_freq', activity, NULL, cnt FROM per
UNION ALL SELECT 'activ_freq', activity, NULL, 0 FROM nw WHERE n_with < (SELECT count(DISTINCT case_id) FROM log)"""


# ---------------------------------------------------------------- inductive miner


def _claim_tree(spark, data_dir, noise: float = 0.0) -> DataFrame:
    return inductive.discover_log_tree(claims(spark, data_dir), noise, model_id=CLAIM_MODEL)


def process_tree(spark, data_dir) -> DataFrame:
    """The inductive-miner tree of the claim log (noise 0), one row per node.

    Adds the node's level (the root is 1), and for the whole tree the node
    count, the depth (a leaf alone has depth 1) and the root operator.
    """
    tree = _claim_tree(spark, data_dir).withColumn("level", F.size(F.split("node_id", r"\.")))
    summary = tree.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.max("level").alias("tree_depth"),
        F.max(F.when(F.col("node_id") == "0", F.col("operator"))).alias("root_operator"),
    )
    return one_row_join(
        tree.select("node_id", "parent_id", "child_index", "operator", "label", "level"), summary
    )


def inductive_petri_net(spark, data_dir) -> DataFrame:
    """A sound Petri net of the claim log from the inductive miner (noise 0).

    One row per place, transition and arc, with the net's place, transition
    and arc counts.
    """
    trees = inductive.collect_trees(_claim_tree(spark, data_dir))
    net, _ = inductive.nets_frame(spark, trees)
    kinds = {"n_places": ["place"], "n_transitions": ["transition"], "n_arcs": ["arc"]}
    return inductive.with_element_counts(net, kinds).drop("model_id")


def bpmn_model(spark, data_dir) -> DataFrame:
    """A BPMN process of the claim log via the inductive miner: events, tasks, gateways and flows."""
    trees = inductive.collect_trees(_claim_tree(spark, data_dir))
    kinds = {
        "n_tasks": ["task"],
        "n_gateways": ["exclusive_gateway", "parallel_gateway"],
        "n_flows": ["sequence_flow"],
    }
    return inductive.with_element_counts(inductive.bpmn_frame(spark, trees), kinds).drop("model_id")


def powl_model(spark, data_dir) -> DataFrame:
    """A partially ordered workflow model of the claim log.

    Node rows (partial_order, xor, loop, activity, tau) and order rows
    (before_id precedes after_id inside a partial order), with the root's
    operator and number of children. Steps that the log only partly orders get
    the order in which it shows them.
    """
    trees = inductive.collect_trees(_claim_tree(spark, data_dir))
    follows = {(r["source"], r["target"]) for r in eventually_follows(claims(spark, data_dir)).collect()}  # activities squared at most
    powl = inductive.powl_frame(spark, trees, follows)
    nodes = powl.where(F.col("row_kind") == "node")
    root = nodes.agg(
        F.max(F.when(F.col("parent_id").isNull(), F.col("operator"))).alias("root_operator"),
        F.count(F.when(F.col("parent_id") == "0", 1)).alias("root_children"),
    )
    return one_row_join(powl.drop("model_id"), root)
