"""One entry point for Petri net discovery, and the bridge from discovered nets to conformance.

``discover_petri_net`` runs the inductive, heuristics or alpha miner and
returns the net as element rows ``(net_id, element, element_id, label,
source_id, target_id, initial_tokens, final_tokens)``. ``net_layout`` turns
such rows into the stored two-table layout (nodes and arcs), the same layout
as reference nets, so a discovered net can be saved, read back and replayed
with :func:`tracemill.sources.nets.collect_nets`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.functions.tree import net_rows, tree_to_net
from tracemill.operators import constraints, inductive

ALGORITHMS = ("inductive", "heuristics", "alpha")
ROW_SCHEMA = (
    "net_id string, element string, element_id string, label string, source_id string, target_id string, "
    "initial_tokens bigint, final_tokens bigint"
)


def discover_petri_net(log: DataFrame, algorithm: str = "inductive", noise: float = 0.0, net_id: str | None = None) -> DataFrame:
    """A Petri net of the log as element rows; ``noise`` applies to the inductive miner only."""
    if algorithm not in ALGORITHMS:
        raise ValueError(f"algorithm must be one of {ALGORITHMS}")
    if not 0.0 <= noise <= 1.0:
        raise ValueError("noise threshold must lie in [0, 1]")
    name = net_id or algorithm
    if algorithm == "inductive":
        tree = inductive.collect_trees(inductive.discover_log_tree(log, noise, model_id=name))[name]
        net = tree_to_net(tree, name)
    elif algorithm == "heuristics":
        net = constraints.heuristics_net(log)
    else:
        net = constraints.alpha_net(log)
    return log.sparkSession.createDataFrame([(name, *r) for r in net_rows(net)], ROW_SCHEMA)


def net_layout(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Element rows as ``(nodes, arcs)`` in the stored net layout."""
    nodes = rows.where(F.col("element").isin("place", "transition")).select(
        "net_id",
        F.col("element_id").alias("node_id"),
        F.col("element").alias("node_kind"),
        "label",
        "initial_tokens",
        "final_tokens",
    )
    arcs = rows.where(F.col("element") == "arc").select("net_id", "source_id", "target_id")
    return nodes, arcs
