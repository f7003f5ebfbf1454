"""Organizational mining: social networks and roles of the resources in a log.

Events with a null resource are removed first. Every network returns the raw
count next to its normalised weight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.log import ACTIVITY, CASE, RESOURCE, SEQ, TS, directly_follows, following, one_row
from tracemill.session import Scratch, ship_package


def _with_resource(log: DataFrame, resource_key: str) -> DataFrame:
    if resource_key not in log.columns:
        raise ValueError(f"resource column {resource_key!r} not in log")
    return log.withColumnRenamed(resource_key, RESOURCE) if resource_key != RESOURCE else log


def _handovers(log: DataFrame) -> DataFrame:
    """Consecutive (earlier, later) resource pairs after dropping null resources."""
    r = log.where(F.col(RESOURCE).isNotNull())
    return directly_follows(r, extra=(RESOURCE,)).select(
        F.col(f"source_{RESOURCE}").alias("source"), F.col(f"target_{RESOURCE}").alias("target")
    )


def _normalise(counts: DataFrame, value: str, denominator: DataFrame) -> DataFrame:
    return one_row(counts, denominator).withColumn("weight", F.try_divide(F.col(value), F.col("_total"))).drop("_total")


def handover_network(log: DataFrame, resource_key: str = RESOURCE) -> DataFrame:
    """(source, target, n, weight): B's event directly follows A's; weight = n / all handovers."""
    log = _with_resource(log, resource_key)
    counts = _handovers(log).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return _normalise(counts, "n", total).select("source", "target", "n", "weight")


def _decayed_handovers(beta: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores of one partition: each resource of a case keeps a sum that falls by ``beta`` with every event."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores: dict[tuple[str, str], float] = defaultdict(float)
        now, sums = None, {}
        for batch in batches:
            for case, resource in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if case != now:
                    now, sums = case, {}
                for earlier, weight in sums.items():
                    scores[earlier, resource] += weight
                sums = {r: w * beta for r, w in sums.items() if w * beta > 0}
                sums[resource] = sums.get(resource, 0.0) + 1.0
        if scores:
            source, target = zip(*scores, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(source), pa.array(target), pa.array(list(scores.values()), pa.float64())], names=["source", "target", "score"])

    return run


def handover_network_decay(log: DataFrame, beta: float = 0.5, resource_key: str = RESOURCE) -> DataFrame:
    """Handovers at every distance d = j - i >= 1 within a case, weighted beta ** (d - 1).

    Each event meets the resources that came before it in its case, not their events, so the work is events
    times resources of a case.
    """
    if not 0.0 <= beta < 1.0:
        raise ValueError("beta must be in [0, 1)")
    ship_package(log.sparkSession)
    log = _with_resource(log, resource_key).where(F.col(RESOURCE).isNotNull()).select(CASE, RESOURCE, TS, SEQ)
    events = log.repartition(CASE).sortWithinPartitions(CASE, TS, SEQ).select(CASE, RESOURCE)
    parts = events.mapInArrow(_decayed_handovers(float(beta)), "source string, target string, score double")
    scores = parts.groupBy("source", "target").agg(F.sum("score").alias("score")).where(F.col("score") > 0)
    total = scores.agg(F.sum("score").alias("_total"))
    return _normalise(scores, "score", total).select("source", "target", "score", "weight")


def handover_summary(log: DataFrame, top_k: int = 10, resource_key: str = RESOURCE) -> DataFrame:
    """Strongest k handovers, resources that only hand over (sources) and only receive (sinks)."""
    log = _with_resource(log, resource_key)
    counts = _handovers(log).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("source"), F.asc("target")]
    top = counts.orderBy(*order).limit(top_k).select(
        F.lit("top").alias("kind"), F.row_number().over(Window.orderBy(*order)).alias("rank"), "source", "target", "n"
    )
    srcs = counts.select(F.col("source").alias("r")).distinct()
    tgts = counts.select(F.col("target").alias("r")).distinct()
    only_src = srcs.join(tgts, "r", "left_anti").select(
        F.lit("source").alias("kind"), F.lit(None).cast("int").alias("rank"), F.col("r").alias("source"),
        F.lit(None).cast("string").alias("target"), F.lit(None).cast("bigint").alias("n"),
    )
    only_tgt = tgts.join(srcs, "r", "left_anti").select(
        F.lit("sink").alias("kind"), F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("source"),
        F.col("r").alias("target"), F.lit(None).cast("bigint").alias("n"),
    )
    return top.unionByName(only_src).unionByName(only_tgt)


def working_together_network(log: DataFrame, resource_key: str = RESOURCE) -> DataFrame:
    """Ordered pairs of different resources with the number of cases both worked on."""
    log = _with_resource(log, resource_key)
    n_cases = log.agg(F.countDistinct(CASE).alias("_total"))
    cr = log.where(F.col(RESOURCE).isNotNull()).select(CASE, RESOURCE).distinct()
    a = cr.select(CASE, F.col(RESOURCE).alias("source"))
    b = cr.select(CASE, F.col(RESOURCE).alias("target"))
    counts = a.join(b, CASE).where(F.col("source") != F.col("target")).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _normalise(counts, "n", n_cases).select("source", "target", "n", "weight")


def subcontracting_network(log: DataFrame, n: int = 2, resource_key: str = RESOURCE) -> DataFrame:
    """A works, B != A works, A works again within a window of n steps; weight = count / cases.

    A's next turn after position i is at i + 2 to i + n; each resource in
    between counts once.
    """
    if n < 2:
        raise ValueError("n must be at least 2")
    log = _with_resource(log, resource_key)
    n_cases = log.agg(F.countDistinct(CASE).alias("_total"))
    r = log.where(F.col(RESOURCE).isNotNull())
    ahead = following(r, [RESOURCE], n)
    s = ahead.select(F.col(RESOURCE).alias("source"), F.array(*[F.col(f"{RESOURCE}_{k}") for k in range(1, n + 1)]).alias("later"))
    s = s.withColumn("back", F.array_position("later", F.col("source"))).where("back > 1")
    s = s.select("source", F.explode(F.array_distinct(F.slice("later", F.lit(1), (F.col("back") - 1).cast("int")))).alias("target"))
    counts = s.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    return _normalise(counts, "n", n_cases).select("source", "target", "n", "weight")


def summarize_networks(networks: dict[str, DataFrame], top_k: int = 10) -> DataFrame:
    """Named networks ``(source, target, n, weight)`` side by side, told apart by ``kind``.

    'resources' and 'connections' count them, 'top' ranks the strongest connections, 'source' lists resources
    that are never a target and 'sink' those that are never a source. An empty network has its counts only.
    """
    spark = next(iter(networks.values())).sparkSession
    named = [links.select(F.lit(name).alias("network"), "source", "target", "n", "weight") for name, links in networks.items()]
    links = Scratch(spark, "networks").store(reduce(DataFrame.unionByName, named))
    ends = F.array(
        F.struct(F.col("source").alias("resource"), F.lit(True).alias("gives")), F.struct(F.col("target").alias("resource"), F.lit(False).alias("gives"))
    )
    roles = links.select("network", F.inline(ends)).groupBy("network", "resource").agg(F.max("gives").alias("gives"), F.max(~F.col("gives")).alias("takes"))

    def counted(rows: DataFrame, kind: str) -> DataFrame:
        names = spark.createDataFrame([(name,) for name in networks], "network string")
        sizes = names.join(rows.groupBy("network").agg(F.count("*").alias("n")), "network", "left")
        return sizes.select("network", F.lit(kind).alias("kind"), F.coalesce("n", F.lit(0)).alias("n"))

    strongest = Window.partitionBy("network").orderBy(F.desc("n"), "source", "target")
    top = links.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top_k).withColumn("kind", F.lit("top"))
    parts = [
        counted(roles, "resources"),
        counted(links, "connections"),
        top,
        roles.where(~F.col("takes")).select("network", F.lit("source").alias("kind"), F.col("resource").alias("source")),
        roles.where(~F.col("gives")).select("network", F.lit("sink").alias("kind"), F.col("resource").alias("target")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("network", "kind", "rank", "source", "target", "n", "weight")


SIMILARITY_BROADCAST_VALUES = 5_000_000


def resource_similarity(log: DataFrame, activity_key: str = ACTIVITY, resource_key: str = RESOURCE) -> DataFrame:
    """Pearson correlation of zero-filled activity-count vectors for every resource pair.

    Each resource's profile becomes a dense vector over the sorted activity
    alphabet (a one-row aggregate, bounded by the number of activities), with
    its sums alongside. The measure is defined for every pair of resources, so
    the pair table is the output itself; it is the only quadratic step and its
    dot products are computed on the pair rows, with no join on activity (whose
    few keys would put all the pairs of an activity into one task).
    """
    log = _with_resource(log, resource_key)
    r = log.where(F.col(RESOURCE).isNotNull())
    counts = r.groupBy(RESOURCE, F.col(activity_key).alias("act")).agg(F.count(F.lit(1)).cast("double").alias("c"))
    alphabet = counts.agg(F.array_sort(F.collect_set("act")).alias("alphabet"))
    profiles = counts.groupBy(RESOURCE).agg(F.map_from_entries(F.collect_list(F.struct("act", "c"))).alias("profile"))
    vec = one_row(profiles, alphabet).select(
        RESOURCE,
        F.size("alphabet").cast("double").alias("m"),
        F.transform("alphabet", lambda a: F.coalesce(F.try_element_at("profile", a), F.lit(0.0))).alias("v"),
    ).withColumn("mean", F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x) / F.col("m"))
    # distances from the mean: exactly zero for a constant vector, however large its counts
    vec = vec.select(RESOURCE, "m", F.transform("v", lambda x: x - F.col("mean")).alias("v"))
    vec = vec.withColumn("ss", F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    a = vec.select(F.col(RESOURCE).alias("source"), F.col("v").alias("va"), F.col("ss").alias("saa"))
    b = vec.select(F.col(RESOURCE).alias("target"), F.col("v").alias("vb"), F.col("ss").alias("sbb"))
    # the vectors are broadcast to every task of the other side when their
    # measured size allows; otherwise the pairs come from a partitioned product
    size = vec.agg(F.count(F.lit(1)).alias("n"), F.max("m").alias("m")).first()
    if size["n"] * max(size["m"] or 0, 1) <= SIMILARITY_BROADCAST_VALUES:
        b = F.broadcast(b)
        # spread the probing side so the pair work runs in parallel
        a = a.repartition(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source")
    pairs = a.crossJoin(b).where(F.col("source") < F.col("target"))
    sxy = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    sim = F.when(F.col("saa") * F.col("sbb") > 0, sxy / F.sqrt(F.col("saa")) / F.sqrt(F.col("sbb")))
    return pairs.select("source", "target", sim.alias("similarity"))


def _activity_roles(spark: SparkSession, activities: DataFrame, links: DataFrame) -> DataFrame:
    """``(act, role)``: linked activities share the smallest of them. The alphabet of a process is small, so
    the driver joins them."""
    role = {r["act"]: r["act"] for r in activities.select("act").collect()}
    for link in links.collect():
        low, high = sorted((role[link["src"]], role[link["dst"]]))
        role = {a: low if r == high else r for a, r in role.items()}
    return F.broadcast(spark.createDataFrame(list(role.items()), "act string, role string"))


def organizational_roles(log: DataFrame, threshold: float = 0.65, top_k: int = 5, activity_key: str = ACTIVITY, resource_key: str = RESOURCE) -> DataFrame:
    """Roles: connected sets of activities whose resource profiles overlap.

    Each activity's profile maps a resource to its share of the activity's
    events. Two activities link when the weighted Jaccard sum(min)/sum(max) of
    their profiles reaches ``threshold``; since both profiles sum to one,
    sum(max) = 2 - sum(min), so only resources shared by both are joined.
    """
    log = _with_resource(log, resource_key)
    r = log.where(F.col(RESOURCE).isNotNull()).withColumnRenamed(activity_key, "act")
    ar = r.groupBy("act", RESOURCE).agg(F.count(F.lit(1)).alias("c"))
    tot = ar.groupBy("act").agg(F.sum("c").alias("n_act"))
    prof = ar.join(tot, "act").withColumn("p", F.col("c") / F.col("n_act"))
    a = prof.select(F.col("act").alias("a"), RESOURCE, F.col("p").alias("pa"))
    b = prof.select(F.col("act").alias("b"), RESOURCE, F.col("p").alias("pb"))
    mins = a.join(b, RESOURCE).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.sum(F.least("pa", "pb")).alias("smin"))
    links = mins.where(F.col("smin") / (F.lit(2.0) - F.col("smin")) >= threshold - 1e-12).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
    role_of = _activity_roles(log.sparkSession, tot, links)
    events = ar.join(role_of, "act")
    roles = events.groupBy("role").agg(
        F.sum("c").alias("n_role"), F.array_sort(F.collect_set("act")).alias("activities"), F.min("act").alias("first_act")
    )
    order = [F.desc("n_role"), F.asc("first_act")]
    top = roles.orderBy(*order).limit(top_k).withColumn("role_rank", F.row_number().over(Window.orderBy(*order)))
    per_res = events.groupBy("role", RESOURCE).agg(F.sum("c").alias("n_events"))
    return per_res.join(F.broadcast(top), "role").select(
        F.col("role_rank").cast("int").alias("role_rank"), "activities", RESOURCE, "n_events"
    )


def dominant_handover_resources(log: DataFrame, min_share: float = 0.5, resource_key: str = RESOURCE) -> DataFrame:
    """Per activity edge, the resources doing more than ``min_share`` of its source events."""
    log = _with_resource(log, resource_key)
    p = directly_follows(log, extra=(RESOURCE,))
    per = p.groupBy("source", "target", F.col(f"source_{RESOURCE}").alias(RESOURCE)).agg(F.count(F.lit(1)).alias("n_resource"))
    edge = per.groupBy("source", "target").agg(F.sum("n_resource").alias("n_edge"))
    return (
        per.join(edge, ["source", "target"])
        .withColumn("share", F.col("n_resource") / F.col("n_edge"))
        .where((F.col("share") > min_share) & F.col(RESOURCE).isNotNull())
        .select("source", "target", RESOURCE, "n_edge", "n_resource", "share")
    )

