"""Connected components of a large undirected graph, as an iterative Spark job.

Alternating star contraction: one step links every larger neighbour of a vertex to the vertex's smallest
neighbour, the next links the smaller neighbours and the vertex itself to it. Chains halve with each round,
so the rounds needed grow with the logarithm of a chain's length, and the loop ends when every component is
a star around its smallest vertex. The smallest neighbours come from a partial aggregation and are stored
before they are joined, so that Spark can split the edges of a hub over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.session import Scratch


def _hang(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link the ``far`` vertex of every pair to the smallest neighbour of its ``near`` vertex."""
    linked = pairs.join(smallest, "near")
    return linked.select(F.col("far").alias("hi"), F.col("least").alias("lo")).where("hi != lo")


def _large_star(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Link all larger neighbours of a vertex to the smallest of the vertex and its neighbours."""
    down = pairs.select(F.col("hi").alias("near"), F.col("lo").alias("far"))
    both = down.unionByName(pairs.select(F.col("lo").alias("near"), F.col("hi").alias("far")))
    least = both.groupBy("near").agg(F.min("far").alias("least")).withColumn("least", F.least("near", "least"))
    return scratch.store(_hang(both.where("far > near"), scratch.store(least)).distinct())


def _small_star(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Link a vertex and all its smaller neighbours to the smallest of them."""
    down = pairs.select(F.col("hi").alias("near"), F.col("lo").alias("far"))
    least = scratch.store(down.groupBy("near").agg(F.min("far").alias("least")))
    own = least.select(F.col("near").alias("hi"), F.col("least").alias("lo"))
    return scratch.store(_hang(down, least).unionByName(own).distinct())


def star_edges(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(src, dst)`` to ``(hi, lo)``: each vertex that has an edge, except the smallest of its
    component, with that smallest vertex."""
    scratch = Scratch(edges.sparkSession, "components")
    pairs = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    pairs = scratch.store(pairs.where("hi != lo").distinct())
    before, now = None, ()
    while now != before:
        pairs = _small_star(_large_star(pairs, scratch), scratch)
        before, now = now, tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
        scratch.keep_last(1)
    return pairs


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either direction is enough).
    Returns ``(id, component)``.
    """
    stars = star_edges(edges).select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    labelled = vertices.select("id").distinct().join(stars, "id", "left")
    return labelled.select("id", F.coalesce("component", "id").alias("component"))
