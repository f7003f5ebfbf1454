"""Petri nets stored as tables, and the small in-memory form used by replay.

Tables: ``nodes(net_id, node_id, node_kind, label, initial_tokens, final_tokens)``
with ``node_kind`` 'place' or 'transition' (a null label is a silent
transition), and ``arcs(net_id, source_id, target_id)``. A net is a model, not
data: its size is fixed by the process, so it is collected (with a size
check) and shipped to the tasks that replay the log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_NET_NODES = 100_000


@dataclass
class PetriNet:
    net_id: str
    places: list[str]
    transitions: list[tuple[str, str | None]]
    pre: list[list[int]] = field(default_factory=list)
    post: list[list[int]] = field(default_factory=list)
    initial: tuple[int, ...] = ()
    final: tuple[int, ...] = ()

    @property
    def by_label(self) -> dict[str, list[int]]:
        out: dict[str, list[int]] = {}
        for i, (_, label) in enumerate(self.transitions):
            if label is not None:
                out.setdefault(label, []).append(i)
        return out


def build_net(net_id: str, nodes: list[dict], arcs: list[tuple[str, str]]) -> PetriNet:
    """Assemble a net from node rows and (source, target) arcs."""
    places = sorted({n["node_id"] for n in nodes if n["node_kind"] == "place"})
    trans = sorted({(n["node_id"], n["label"]) for n in nodes if n["node_kind"] == "transition"}, key=lambda x: x[0])
    p_index = {p: i for i, p in enumerate(places)}
    t_index = {t: i for i, (t, _) in enumerate(trans)}
    pre = [[] for _ in trans]
    post = [[] for _ in trans]
    for s, t in arcs:
        if s in p_index and t in t_index:
            pre[t_index[t]].append(p_index[s])
        elif s in t_index and t in p_index:
            post[t_index[s]].append(p_index[t])
        else:
            raise ValueError(f"arc {s} -> {t} does not join a place and a transition of net {net_id}")
    init = [0] * len(places)
    fin = [0] * len(places)
    for n in nodes:
        if n["node_kind"] == "place":
            init[p_index[n["node_id"]]] = int(n.get("initial_tokens") or 0)
            fin[p_index[n["node_id"]]] = int(n.get("final_tokens") or 0)
    return PetriNet(net_id, places, trans, pre, post, tuple(init), tuple(fin))


def collect_nets(nodes: DataFrame, arcs: DataFrame) -> dict[str, PetriNet]:
    """Collect every net of the two tables (identical node rows count once)."""
    n_nodes = nodes.count()
    if n_nodes > MAX_NET_NODES:
        raise ValueError(f"{n_nodes} net nodes exceed the limit of {MAX_NET_NODES} for an in-memory model")
    node_rows = [r.asDict() for r in nodes.dropDuplicates(["net_id", "node_id"]).collect()]
    arc_rows = arcs.select("net_id", "source_id", "target_id").distinct().collect()
    nets: dict[str, PetriNet] = {}
    for net_id in sorted({r["net_id"] for r in node_rows}):
        nets[net_id] = build_net(
            net_id,
            [r for r in node_rows if r["net_id"] == net_id],
            [(a["source_id"], a["target_id"]) for a in arc_rows if a["net_id"] == net_id],
        )
    return nets


def read_nets(spark: SparkSession, data_dir: str) -> dict[str, PetriNet]:
    base = data_dir.rstrip("/")
    nodes = spark.read.parquet(f"{base}/net_nodes.parquet")
    arcs = spark.read.parquet(f"{base}/net_arcs.parquet")
    return collect_nets(nodes, arcs)


def net_tables(spark: SparkSession, net: PetriNet) -> tuple[DataFrame, DataFrame]:
    """The net as ``(nodes, arcs)`` tables in the stored layout."""
    rows = [
        (net.net_id, p, "place", None, net.initial[i], net.final[i]) for i, p in enumerate(net.places)
    ] + [(net.net_id, t, "transition", label, 0, 0) for t, label in net.transitions]
    nodes = spark.createDataFrame(
        rows, "net_id string, node_id string, node_kind string, label string, initial_tokens bigint, final_tokens bigint"
    )
    arc_rows = []
    for ti, (t, _) in enumerate(net.transitions):
        arc_rows += [(net.net_id, net.places[p], t) for p in net.pre[ti]]
        arc_rows += [(net.net_id, t, net.places[p]) for p in net.post[ti]]
    arcs = spark.createDataFrame(arc_rows, "net_id string, source_id string, target_id string")
    return nodes, arcs.select("net_id", F.col("source_id"), F.col("target_id"))
