"""Graph discovery over a log: directly-follows graph, dependency graph, temporal profile."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.gaps import gap_moments
from tracemill.functions.log import ACTIVITY, CASE, SEQ, TS, directly_follows, following, variants, with_position
from tracemill.operators.stats import start_end_activities
from tracemill.session import ship_package


def dfg_edges(log: DataFrame) -> DataFrame:
    """(source, target, n): how often target's event directly follows source's in a case."""
    return directly_follows(log).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def directly_follows_graph(log: DataFrame) -> DataFrame:
    """Edges (kind 'edge') plus start and end activity counts in one long table."""
    edges = dfg_edges(log).select(F.lit("edge").alias("kind"), "source", "target", "n")
    se = start_end_activities(log)
    starts = se.where(F.col("kind") == "start").select(
        F.lit("start").alias("kind"), F.lit(None).cast("string").alias("source"), F.col(ACTIVITY).alias("target"), F.col("n_cases").alias("n")
    )
    ends = se.where(F.col("kind") == "end").select(
        F.lit("end").alias("kind"), F.col(ACTIVITY).alias("source"), F.lit(None).cast("string").alias("target"), F.col("n_cases").alias("n")
    )
    return edges.unionByName(starts).unionByName(ends)


def heuristics_dependency_graph(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Heuristics-miner dependency measure of every directly-follows pair, kept when >= threshold.

    (ab - ba) / (ab + ba + 1) for a != b and aa / (aa + 1) for self-loops. The
    edge table is bounded by activities squared, so its self-join is cheap.
    """
    e = dfg_edges(log)
    rev = e.select(F.col("source").alias("target"), F.col("target").alias("source"), F.col("n").alias("n_reverse"))
    j = e.join(rev, ["source", "target"], "left").withColumn("n_reverse", F.coalesce("n_reverse", F.lit(0)))
    dep = F.when(
        F.col("source") == F.col("target"), F.col("n") / (F.col("n") + 1)
    ).otherwise((F.col("n") - F.col("n_reverse")) / (F.col("n") + F.col("n_reverse") + 1))
    return j.withColumn("dependency", dep).where(F.col("dependency") >= threshold).select(
        "source", "target", "n", "n_reverse", "dependency"
    )


def two_step_loops(log: DataFrame) -> DataFrame:
    """Pairs ``a < b`` that cases pass as a, b, a or b, a, b, with the heuristics measure for such loops."""
    first, second = F.col(ACTIVITY), F.col(f"{ACTIVITY}_1")
    ahead = following(log.select(CASE, ACTIVITY, TS, SEQ), [ACTIVITY], 2)
    loops = ahead.where((first == F.col(f"{ACTIVITY}_2")) & (first != second)).select(
        CASE, F.least(first, second).alias("a"), F.greatest(first, second).alias("b"), (first < second).alias("from_a")
    )
    per_case = loops.groupBy(CASE, "a", "b").agg(F.count_if("from_a").alias("n_aba"), F.count_if(~F.col("from_a")).alias("n_bab"))
    pairs = per_case.groupBy("a", "b").agg(F.sum("n_aba").alias("n_aba"), F.sum("n_bab").alias("n_bab"), F.count("*").alias("n_cases"))
    n = F.col("n_aba") + F.col("n_bab")
    return pairs.withColumn("dependency", n / (n + 1))


def concurrent_pairs(log: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Ordered pairs ``(a, b)`` that follow each other both ways, neither way over ``ratio`` times as often."""
    edges = dfg_edges(log).where("source != target")
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), F.col("n").alias("m"))
    both = edges.join(back, ["source", "target"]).where((F.col("n") <= ratio * F.col("m")) & (F.col("m") <= ratio * F.col("n")))
    return both.select(F.col("source").alias("a"), F.col("target").alias("b"))


def eventually_follows(log: DataFrame) -> DataFrame:
    """``(source, target, n_cases)``: cases in which some event of the target comes after one of the source.

    Each variant compares the first place of every activity with the last of every other.
    """
    v = F.col("variant")
    last = lambda a: F.size(v) + 1 - F.array_position(F.reverse(v), a)
    places = F.transform(F.array_distinct(v), lambda a: F.struct(a.alias("act"), F.array_position(v, a).alias("first"), last(a).alias("last")))
    each = variants(log).select("n_cases", places.alias("places")).select("n_cases", "places", F.explode("places").alias("x"))
    later = each.select("n_cases", "x", F.explode(F.filter("places", lambda y: y["last"] > F.col("x.first"))).alias("y"))
    return later.groupBy(F.col("x.act").alias("source"), F.col("y.act").alias("target")).agg(F.sum("n_cases").alias("n_cases"))


def partial_order_variants(log: DataFrame) -> DataFrame:
    """Variants that swaps of neighbouring concurrent events turn into each other, as one row each.

    Every sequence is brought into one form: an event's level is one above that of the last earlier event it
    is not concurrent with, and events are sorted by level, then activity. Sequences have the same form exactly
    when such swaps lead from one to the other.
    """
    apart = {(r["a"], r["b"]) for r in concurrent_pairs(log).collect()}  # at most activities squared
    ship_package(log.sparkSession)

    def normal_form(variant: list[str]) -> list[str]:
        last: dict[str, int] = {}
        placed = []
        for activity in variant:
            last[activity] = 1 + max((level for other, level in last.items() if (activity, other) not in apart), default=0)
            placed.append((last[activity], activity))
        return [activity for _, activity in sorted(placed)]

    def add_form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(form=[normal_form(list(v)) for v in batch["variant"]])

    forms = variants(log).mapInPandas(add_form, "variant array<string>, n_cases long, form array<string>")
    groups = forms.groupBy("form").agg(F.min("variant").alias("variant"), F.count("*").alias("n_variants"), F.sum("n_cases").alias("n_cases"))
    return groups.drop("form")


#: A spread below this part of the mean is rounding: gaps in microseconds that differ have a larger one.
_ROUNDING = 1e-14


def temporal_profile(log: DataFrame) -> DataFrame:
    """Mean and sample std of the gap between every ordered pair of positions i < j in a case.

    Each task goes through its cases in order and keeps sums per pair of activities, so no pairs of events are made
    (see :mod:`tracemill.functions.gaps`); the sums of all tasks are merged about their common mean.
    """
    ship_package(log.sparkSession)
    events = log.select(CASE, ACTIVITY, TS, SEQ).repartition(CASE).sortWithinPartitions(CASE, TS, SEQ).select(CASE, ACTIVITY, F.unix_micros(TS))
    parts = events.mapInArrow(gap_moments, "source string, target string, n long, mean double, squares double")
    per_pair = parts.groupBy("source", "target").agg(F.sum("n").alias("n"), F.collect_list(F.struct("n", "mean", "squares")).alias("parts"))  # one for each task
    least = F.array_min(F.transform("parts", lambda p: p["mean"]))
    mean = least + F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["n"] * (p["mean"] - least)) / F.col("n")
    squares = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["squares"] + p["n"] * (p["mean"] - F.col("mean_s")) * (p["mean"] - F.col("mean_s")))
    spread = F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).otherwise(0.0)
    merged = per_pair.withColumn("mean_s", mean).withColumn("squares", squares).withColumn("std_s", spread)
    return merged.select("source", "target", "n", "mean_s", F.when(F.col("std_s") > _ROUNDING * F.abs("mean_s"), F.col("std_s")).otherwise(0.0).alias("std_s"))


def temporal_deviations(log: DataFrame, limit: float) -> DataFrame:
    """Pairs of events of a case whose gap lies over ``limit`` standard deviations from the log's mean gap.

    Compares every two events of a case. Activity pairs whose gaps are all equal have no deviations.
    """
    usual = temporal_profile(log).where("std_s > 0").select("source", "target", "mean_s", "std_s")
    p = with_position(log.select(CASE, ACTIVITY, TS, SEQ), "pos").select(CASE, (F.col("pos") - 1).cast("int").alias("pos"), ACTIVITY, F.unix_micros(TS).alias("t"))
    earlier = p.select(CASE, F.col("pos").alias("source_position"), F.col(ACTIVITY).alias("source"), F.col("t").alias("t0"))
    later = p.select(CASE, F.col("pos").alias("target_position"), F.col(ACTIVITY).alias("target"), F.col("t").alias("t1"))
    pairs = earlier.join(later, CASE).where("source_position < target_position").withColumn("gap_s", (F.col("t1") - F.col("t0")) / 1e6)
    scored = pairs.join(usual, ["source", "target"]).withColumn("deviation", (F.col("gap_s") - F.col("mean_s")) / F.col("std_s"))
    return scored.where(F.abs("deviation") > limit).select(
        CASE, "source_position", "target_position", "source", "target", "gap_s", "mean_s", "std_s", "deviation"
    )


def start_activities(log: DataFrame) -> DataFrame:
    return start_end_activities(log).where(F.col("kind") == "start").select(ACTIVITY, "n_cases")


def end_activities(log: DataFrame) -> DataFrame:
    return start_end_activities(log).where(F.col("kind") == "end").select(ACTIVITY, "n_cases")

