"""Profiles of a log as tables: features, attributes, variants, edges, cases, charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.log import (
    ACTIVITY,
    CASE,
    MICROS_PER_SECOND,
    SEQ,
    TS,
    case_spans,
    cases,
    directly_follows,
    event_order,
    following,
    seconds_between,
)
from tracemill.functions.quantiles import aggregate_with_quantiles


def case_feature_table(log: DataFrame) -> DataFrame:
    """Long per-case features: 'act:<a>' counts, 'df:<a>-><b>' counts and 'duration_s'."""
    acts = log.groupBy(CASE, ACTIVITY).agg(F.count(F.lit(1)).alias("v")).select(
        CASE, F.concat(F.lit("act:"), F.col(ACTIVITY)).alias("feature"), F.col("v").cast("double").alias("value")
    )
    dfs = (
        directly_follows(log)
        .groupBy(CASE, "source", "target")
        .agg(F.count(F.lit(1)).alias("v"))
        .select(
            CASE,
            F.concat(F.lit("df:"), F.col("source"), F.lit("->"), F.col("target")).alias("feature"),
            F.col("v").cast("double").alias("value"),
        )
    )
    dur = case_spans(log).select(CASE, F.lit("duration_s").alias("feature"), F.col("duration_s").alias("value"))
    return acts.unionByName(dfs).unionByName(dur)


def attribute_profile(log: DataFrame, text_attrs=("resource", "line_of_business"), numeric_attrs=("amount", "crp"), top_n: int = 5) -> DataFrame:
    """Top values of text attributes and null/min/quartiles/max of numeric ones.

    The attributes are unpivoted into one (attribute, value) column so each kind
    is a single aggregation whatever the number of attributes.
    """
    parts = []
    if text_attrs:
        stacked = log.select(
            F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("item")) for a in text_attrs])).alias("p")
        ).select("p.*")
        counts = stacked.groupBy("attribute", "item").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy("attribute").orderBy(F.desc("n"), F.asc("item"))
        top = counts.where(F.col("item").isNotNull()).withColumn("r", F.row_number().over(w)).where(F.col("r") <= top_n)
        nulls = stacked.groupBy("attribute").agg(F.count(F.when(F.col("item").isNull(), 1)).alias("n")).withColumn("item", F.lit("null"))
        parts.append(top.select("attribute", "item", "n", F.lit(None).cast("double").alias("x")))
        parts.append(nulls.select("attribute", "item", "n", F.lit(None).cast("double").alias("x")))
    if numeric_attrs:
        stacked = log.select(
            F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("v")) for a in numeric_attrs])).alias("p")
        ).select(F.col("p.attribute").alias("attribute"), F.when(F.isnan("p.v"), None).otherwise(F.col("p.v")).alias("v"))
        agg = aggregate_with_quantiles(
            stacked,
            ["attribute"],
            "v",
            {"p25": 0.25, "p50": 0.5, "p75": 0.75},
            F.count(F.when(F.col("v").isNull(), 1)).alias("n_null"),
            F.count("v").alias("n"),
            F.min("v").alias("min"),
            F.max("v").alias("max"),
        )
        parts.append(agg.select("attribute", F.lit("null").alias("item"), F.col("n_null").alias("n"), F.lit(None).cast("double").alias("x")))
        parts.append(
            agg.select(
                "attribute",
                "n",
                F.explode(F.array(*[F.struct(F.lit(s).alias("item"), F.col(s).alias("x")) for s in ("min", "p25", "p50", "p75", "max")])).alias("s"),
            ).select("attribute", "s.item", "n", "s.x")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def variant_performance(log: DataFrame) -> DataFrame:
    """Every variant with its case count and mean, median and p90 case duration."""
    return aggregate_with_quantiles(
        cases(log),
        ["variant"],
        "duration_us",
        {"median_s": 0.5, "p90_s": 0.9},
        F.count(F.lit(1)).alias("n_cases"),
        (F.avg("duration_us") / MICROS_PER_SECOND).alias("mean_s"),
        unit=MICROS_PER_SECOND,
    )


def dfg_performance(log: DataFrame) -> DataFrame:
    """Every directly-follows edge with frequency and waiting-time statistics in seconds."""
    p = directly_follows(log).withColumn("gap_us", F.unix_micros("target_ts") - F.unix_micros("source_ts"))
    edges = aggregate_with_quantiles(
        p,
        ["source", "target"],
        "gap_us",
        {"median_s": 0.5},
        F.count(F.lit(1)).alias("n"),
        (F.avg("gap_us") / MICROS_PER_SECOND).alias("mean_s"),
        (F.min("gap_us") / MICROS_PER_SECOND).alias("min_s"),
        (F.max("gap_us") / MICROS_PER_SECOND).alias("max_s"),
        F.coalesce(F.stddev_samp(F.col("gap_us") / MICROS_PER_SECOND), F.lit(0.0)).alias("std_s"),
        unit=MICROS_PER_SECOND,
    )
    return edges.select("source", "target", "n", "mean_s", "median_s", "min_s", "max_s", "std_s")


def case_detail(log: DataFrame, case_ids, attributes=("resource", "amount", "note")) -> DataFrame:
    """The ordered events of the given cases with a 1-based position; unknown ids give no rows."""
    ids = list(case_ids)
    if not ids:
        raise ValueError("case_ids must not be empty")
    chosen = log.where(F.col(CASE).isin(ids))
    return chosen.select(
        CASE,
        F.row_number().over(event_order()).alias("position"),
        ACTIVITY,
        TS,
        *[F.col(a) for a in attributes if a in log.columns],
    )


def case_detail_map(log: DataFrame, case_ids) -> DataFrame:
    """Like :func:`case_detail`, with all non-missing attributes packed in one map column."""
    attrs = [c for c in log.columns if c not in (CASE, ACTIVITY, TS, SEQ)]
    base = case_detail(log, case_ids, attributes=tuple(attrs))
    packed = F.map_from_arrays(F.array(*[F.lit(a) for a in attrs]), F.array(*[F.col(a).cast("string") for a in attrs]))
    return base.select(CASE, "position", ACTIVITY, TS, F.map_filter(packed, lambda k, v: v.isNotNull()).alias("attributes"))


def latest_events(log: DataFrame, n: int = 50) -> DataFrame:
    """The n most recent events, newest first (ties by seq descending)."""
    order = [F.desc(TS), F.desc(SEQ)]
    top = log.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), CASE, ACTIVITY, TS, SEQ, "resource"
    )


def dotted_chart_counts(log: DataFrame, attribute: str = ACTIVITY) -> DataFrame:
    """Events and distinct cases per UTC day and attribute value."""
    if attribute not in log.columns:
        raise ValueError(f"attribute {attribute!r} not in log")
    return log.groupBy(F.to_date(TS).alias("day"), F.col(attribute)).agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct(CASE).alias("n_cases")
    )


def dotted_chart_points(log: DataFrame, attributes=(ACTIVITY,)) -> DataFrame:
    """The raw dotted-chart points: case, time and the chosen attributes."""
    for a in attributes:
        if a not in log.columns:
            raise ValueError(f"attribute {a!r} not in log")
    return log.select(CASE, TS, *attributes)


def performance_spectrum(log: DataFrame, activities) -> DataFrame:
    """Per-case timings along an ordered list of activities.

    Only events with listed labels are kept; each position whose next len(list)
    kept events carry the list in order starts a run; each run yields
    len(list) - 1 segments.
    """
    acts = list(activities)
    if len(acts) < 2:
        raise ValueError("give at least two activities")
    k = len(acts)
    kept = log.where(F.col(ACTIVITY).isin(acts)).select(CASE, TS, SEQ, ACTIVITY)
    ahead = following(kept, [ACTIVITY, TS], k - 1)
    cols = [F.col(CASE), F.col(TS).alias("ts0"), F.col(SEQ).alias("seq0"), F.col(ACTIVITY).alias("a0")]
    for i in range(1, k):
        cols.append(F.col(f"{ACTIVITY}_{i}").alias(f"a{i}"))
        cols.append(F.col(f"{TS}_{i}").alias(f"ts{i}"))
    seq = ahead.select(*cols)
    match = F.lit(True)
    for i, a in enumerate(acts):
        match = match & (F.col(f"a{i}") == F.lit(a))
    runs = seq.where(match).withColumn(
        "run_no", F.row_number().over(Window.partitionBy(CASE).orderBy("ts0", "seq0"))
    )
    segs = runs.select(
        CASE,
        "run_no",
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("segment"), F.col(f"ts{i}").alias("start_ts"), F.col(f"ts{i+1}").alias("end_ts")) for i in range(k - 1)])
        ).alias("s"),
    )
    return segs.select(
        CASE,
        "run_no",
        F.col("s.segment").alias("segment"),
        F.col("s.start_ts").alias("start_ts"),
        F.col("s.end_ts").alias("end_ts"),
        seconds_between("s.end_ts", "s.start_ts").alias("gap_s"),
    )
