"""Log statistics: summaries, variants, start/end activities, durations, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.log import ACTIVITY, CASE, MICROS_PER_SECOND, SEQ, TS, case_spans, cases, one_row, variants
from tracemill.functions.quantiles import aggregate_with_quantiles


def describe_log(log: DataFrame, n_names: int = 20) -> DataFrame:
    """One row: case, event and activity counts, the first activity names, time range."""
    return log.agg(
        F.countDistinct(CASE).alias("n_cases"),
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct(ACTIVITY).alias("n_activities"),
        F.slice(F.array_sort(F.collect_set(ACTIVITY)), 1, n_names).alias("activities"),
        F.min(TS).alias("min_ts"),
        F.max(TS).alias("max_ts"),
    )


def variant_counts(log: DataFrame, top_k: int = 20) -> DataFrame:
    """The top-k variants by case count (ties by variant ascending) and the variant total."""
    if top_k < 1:
        raise ValueError("top_k must be at least 1")
    v = variants(log)
    top = v.orderBy(F.desc("n_cases"), F.asc("variant")).limit(top_k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_cases"), F.asc("variant"))))
    total = v.agg(F.count(F.lit(1)).alias("n_variants"))
    return one_row(ranked, total).select("rank", "variant", "n_cases", "n_variants")


def start_end_activities(log: DataFrame) -> DataFrame:
    """Cases per first activity (kind 'start') and per last activity (kind 'end')."""
    order = F.struct(F.col(TS), F.col(SEQ))
    ends = log.groupBy(CASE).agg(
        F.min_by(ACTIVITY, order).alias("start"), F.max_by(ACTIVITY, order).alias("end")
    )
    long = ends.select(F.expr("stack(2, 'start', start, 'end', end) as (kind, activity)"))
    return long.groupBy("kind", "activity").agg(F.count(F.lit(1)).alias("n_cases"))


def case_duration_stats(log: DataFrame, quantiles: tuple[int, ...] = (50, 75, 90, 95, 99)) -> DataFrame:
    """Count, min, max, mean and the given percentiles (``p50_s``, ...) of case durations in seconds."""
    return aggregate_with_quantiles(
        case_spans(log),
        [],
        "duration_us",
        {f"p{q}_s": q / 100 for q in quantiles},
        F.count(F.lit(1)).alias("n_cases"),
        (F.min("duration_us") / MICROS_PER_SECOND).alias("min_s"),
        (F.max("duration_us") / MICROS_PER_SECOND).alias("max_s"),
        (F.avg("duration_us") / MICROS_PER_SECOND).alias("mean_s"),
        unit=MICROS_PER_SECOND,
    )


def cycle_time(log: DataFrame) -> DataFrame:
    """Mean gap between consecutive case completions.

    The gaps of the sorted completion times telescope to (last - first), so no
    global sort is needed: one partial aggregation over the case ends.
    """
    c = case_spans(log)
    agg = c.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.min("end_ts").alias("first_end"),
        F.max("end_ts").alias("last_end"),
    )
    span = (F.unix_micros("last_end") - F.unix_micros("first_end")) / 1e6
    return agg.select(
        "n_cases",
        F.when(F.col("n_cases") >= 2, F.try_divide(span, F.col("n_cases") - 1)).alias("cycle_time_s"),
    )


def sample_first_cases(log: DataFrame, n: int = 5) -> DataFrame:
    """The first n cases by start time (ties by case_id), with the total number of cases."""
    c = case_spans(log)
    ranked = (
        c.orderBy("start_ts", CASE)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy("start_ts", CASE)))
    )
    total = c.agg(F.count(F.lit(1)).alias("n_total_cases"))
    return one_row(ranked, total).select("rank", CASE, "start_ts", "n_events", "n_total_cases")


def longest_shortest_cases(log: DataFrame, n: int = 5) -> DataFrame:
    """The n cases with most and the n with fewest events, ties by case_id ascending."""
    c = case_spans(log).select(CASE, "n_events")
    longest = (
        c.orderBy(F.desc("n_events"), F.asc(CASE))
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_events"), F.asc(CASE))))
        .withColumn("kind", F.lit("longest"))
    )
    shortest = (
        c.orderBy(F.asc("n_events"), F.asc(CASE))
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.asc("n_events"), F.asc(CASE))))
        .withColumn("kind", F.lit("shortest"))
    )
    return longest.unionByName(shortest).select("kind", "rank", CASE, "n_events")


def rework_activities(log: DataFrame) -> DataFrame:
    """Activities repeated within some case, with how many cases contain and repeat them."""
    per_case = log.groupBy(CASE, ACTIVITY).agg(F.count(F.lit(1)).alias("k"))
    return (
        per_case.groupBy(ACTIVITY)
        .agg(
            F.count(F.lit(1)).alias("n_cases_with"),
            F.count(F.when(F.col("k") >= 2, 1)).alias("n_cases_repeated"),
            F.max("k").alias("max_in_case"),
        )
        .where(F.col("max_in_case") >= 2)
    )


def case_table(log: DataFrame) -> DataFrame:
    """Per-case rows (n_events, start/end, duration, variant) for callers who persist them."""
    return cases(log)
