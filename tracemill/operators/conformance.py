"""Conformance checking of a log against Petri nets, as Spark jobs.

Replay only depends on a case's activity sequence, so the work is done once
per distinct variant: variants are built with a partial aggregation, spread
over tasks by ``mapInPandas`` (the fixed-size net travels in the function's
closure), and the per-variant results are joined back to the cases. A hot
variant (many cases) costs one replay; the join back is an equi-join that AQE
may broadcast or split when skewed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.log import CASE, cases, one_row_join
from tracemill.functions.petri import NetFollower, TokenReplay, alignment_cost, optimal_alignment, replay_fitness, shortest_model_run
from tracemill.session import ship_package
from tracemill.sources.nets import PetriNet

FIT_TOLERANCE = 0.999999


def _variant_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = cases(log).select(CASE, "n_events", "variant")
    v = c.groupBy("variant").agg(F.count(F.lit(1)).alias("n_cases"))
    return c, v


def _spread(v: DataFrame) -> DataFrame:
    """Spread variants evenly over tasks before the Python step."""
    ship_package(v.sparkSession)
    n = int(v.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return v.repartition(n, F.xxhash64("variant"))


def replay_variants(variants: DataFrame, net: PetriNet) -> DataFrame:
    """Token counts and fitness for each distinct variant."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        replay = TokenReplay(net)
        for pdf in batches:
            rows = []
            for var in pdf["variant"]:
                p, c, m, r = replay(list(var))
                rows.append((var, p, c, m, r, replay_fitness(p, c, m, r), m == 0 and r == 0))
            yield pd.DataFrame(rows, columns=["variant", "produced", "consumed", "missing", "remaining", "fitness", "is_fit"])

    schema = "variant array<string>, produced bigint, consumed bigint, missing bigint, remaining bigint, fitness double, is_fit boolean"
    return _spread(variants.select("variant")).mapInPandas(run, schema)


def token_replay_cases(log: DataFrame, net: PetriNet) -> DataFrame:
    """Per case: n_events, produced, consumed, missing, remaining tokens, fitness and is_fit."""
    c, v = _variant_rows(log)
    r = replay_variants(v, net)
    return c.join(r, "variant").select(CASE, "n_events", "produced", "consumed", "missing", "remaining", "fitness", "is_fit")


def align_variants(variants: DataFrame, net: PetriNet) -> DataFrame:
    """Optimal alignment cost and fitness for each distinct variant."""
    model_len = shortest_model_run(net)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for var in pdf["variant"]:
                trace = list(var)
                cost = alignment_cost(net, trace)
                denom = len(trace) + model_len
                fit = 1.0 - cost / denom if denom else 1.0
                rows.append((var, cost, fit, fit >= FIT_TOLERANCE))
            yield pd.DataFrame(rows, columns=["variant", "cost", "fitness", "is_fit"])

    return _spread(variants.select("variant")).mapInPandas(run, "variant array<string>, cost bigint, fitness double, is_fit boolean")


def alignment_cases(log: DataFrame, net: PetriNet) -> DataFrame:
    """Per case: net_id, n_events, alignment cost, fitness and is_fit."""
    c, v = _variant_rows(log)
    a = align_variants(v, net)
    return c.join(a, "variant").select(F.lit(net.net_id).alias("net_id"), CASE, "n_events", "cost", "fitness", "is_fit")


def case_alignments(log: DataFrame, net: PetriNet) -> DataFrame:
    """Which steps each case skipped and which it added: one cheapest alignment with the net.

    Columns: case_id, cost, activities and, for each of them, who does it in ``moves``: 'sync' (case and net), 'log'
    (only the case, an added step) or 'model' (only the net, a skipped step).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for variant in pdf["variant"]:
                cost, steps = optimal_alignment(net, list(variant))
                rows.append((variant, cost, [a for a, _ in steps], [m for _, m in steps]))
            yield pd.DataFrame(rows, columns=["variant", "cost", "activities", "moves"])

    c, v = _variant_rows(log)
    aligned = _spread(v.select("variant")).mapInPandas(run, "variant array<string>, cost bigint, activities array<string>, moves array<string>")
    return c.join(aligned, "variant").select(CASE, "cost", "activities", "moves")


def fitness_summary(per_case: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """num_cases, num_fit_cases and mean_trace_fitness (0.0 without cases)."""
    aggs = [
        F.count(F.lit(1)).alias("num_cases"),
        F.count(F.when(F.col("is_fit"), 1)).alias("num_fit_cases"),
        F.coalesce(F.avg("fitness"), F.lit(0.0)).alias("mean_trace_fitness"),
    ]
    return per_case.groupBy(*keys).agg(*aggs) if keys else per_case.agg(*aggs)


def deviating_variants(log: DataFrame, net: PetriNet, top_k: int = 10) -> DataFrame:
    """The variants losing most fitness, weighted by case count: n_cases * (1 - fitness)."""
    _, v = _variant_rows(log)
    a = align_variants(v, net)
    scored = v.join(a, "variant").where(F.col("fitness") < 1.0).withColumn(
        "loss", F.col("n_cases") * (F.lit(1.0) - F.col("fitness"))
    )
    order = [F.desc("loss"), F.asc("variant")]
    top = scored.orderBy(*order).limit(top_k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "variant", "n_cases", "cost", "fitness", "loss"
    )


def net_precision(log: DataFrame, net: PetriNet) -> DataFrame:
    """How much of what the net allows the log shows: one row ``(net_id, n_allowed, n_seen, precision)``.

    Every distinct beginning of a case that the net can follow counts with its number of cases: how many
    activities the net allows next, and how many of them some case goes on with. Each variant is followed
    once; a digest stands for each of its beginnings.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        follower = NetFollower(net)
        for pdf in batches:
            rows = []
            for variant, n in zip(pdf["variant"], pdf["n_cases"], strict=True):
                trace, digest = list(variant), hashlib.sha256()
                for i, allowed in enumerate(follower.allowed(trace)):
                    after = trace[i] if i < len(trace) else None
                    rows.append((digest.digest(), int(n), len(allowed), after if after in allowed else None))
                    label = (after or "").encode()
                    digest.update(len(label).to_bytes(8, "big") + label)
            yield pd.DataFrame(rows, columns=["beginning", "n_cases", "allowed", "after"])

    _, v = _variant_rows(log)
    steps = _spread(v).mapInPandas(run, "beginning binary, n_cases long, allowed long, after string")
    # partial sums first: the empty beginning is part of every variant
    ways = steps.groupBy("beginning", "allowed", "after").agg(F.sum("n_cases").alias("n"))
    beginnings = ways.groupBy("beginning", "allowed").agg(F.sum("n").alias("n"), F.count("after").alias("seen"))
    total = beginnings.agg(
        F.coalesce(F.sum(F.col("n") * F.col("allowed")), F.lit(0)).alias("n_allowed"), F.coalesce(F.sum(F.col("n") * F.col("seen")), F.lit(0)).alias("n_seen")
    )
    return total.select(F.lit(net.net_id).alias("net_id"), "n_allowed", "n_seen", F.try_divide("n_seen", "n_allowed").alias("precision"))


def check_variants(variants: DataFrame, net: PetriNet) -> DataFrame:
    """Token replay and optimal alignment of each distinct variant in one pass over the variants.

    ``n_cases`` travels with each variant, so no join back to the variants is needed.
    """
    model_len = shortest_model_run(net)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        replay = TokenReplay(net)
        for pdf in batches:
            rows = []
            for var, n in zip(pdf["variant"], pdf["n_cases"]):
                trace = list(var)
                p, c, m, r = replay(trace)
                cost = alignment_cost(net, trace)
                denom = len(trace) + model_len
                fit = 1.0 - cost / denom if denom else 1.0
                rows.append((var, int(n), replay_fitness(p, c, m, r), m == 0 and r == 0, cost, fit, fit >= FIT_TOLERANCE))
            yield pd.DataFrame(
                rows,
                columns=[
                    "variant", "n_cases", "replay_fitness", "replay_fit", "alignment_cost", "alignment_fitness",
                    "alignment_fit",
                ],
            )

    schema = (
        "variant array<string>, n_cases bigint, replay_fitness double, replay_fit boolean, alignment_cost bigint, "
        "alignment_fitness double, alignment_fit boolean"
    )
    return _spread(variants.select("variant", "n_cases")).mapInPandas(run, schema)


def conformance_report(log: DataFrame, net: PetriNet, top_k: int = 10) -> DataFrame:
    """Replay against alignment on one net, and the variants that deviate most.

    One row per deviating variant among the ``top_k`` with the largest loss
    ``n_cases * (1 - alignment_fitness)``: its rank, case count, replay and
    alignment fitness and alignment cost. Every row also carries the log-wide
    figures: cases, fitting cases and mean fitness (over cases) of both methods.
    """
    _, v = _variant_rows(log)
    checked = check_variants(v, net).persist()
    w = F.col("n_cases")
    summary = checked.agg(
        F.sum(w).alias("num_cases"),
        F.coalesce(F.sum(F.when(F.col("replay_fit"), w)), F.lit(0)).alias("replay_fit_cases"),
        F.coalesce(F.sum(w * F.col("replay_fitness")) / F.sum(w), F.lit(0.0)).alias("replay_mean_fitness"),
        F.coalesce(F.sum(F.when(F.col("alignment_fit"), w)), F.lit(0)).alias("alignment_fit_cases"),
        F.coalesce(F.sum(w * F.col("alignment_fitness")) / F.sum(w), F.lit(0.0)).alias("alignment_mean_fitness"),
    )
    scored = checked.where(~F.col("alignment_fit") | ~F.col("replay_fit")).withColumn(
        "loss", w * (F.lit(1.0) - F.col("alignment_fitness"))
    )
    order = [F.desc("loss"), F.asc("variant")]
    top = scored.orderBy(*order).limit(top_k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "variant",
        "n_cases",
        "replay_fitness",
        "alignment_cost",
        "alignment_fitness",
        "loss",
    )
    return one_row_join(top, summary)
