"""Analyses that combine several operators into one answer about the claim log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.log import ACTIVITY, CASE, MICROS_PER_SECOND, case_spans, cases, directly_follows, one_row, variants
from tracemill.functions.quantiles import aggregate_with_quantiles
from tracemill.operators import org
from tracemill.operators.conformance import align_variants
from tracemill.plans.claims import CLAIM_LOG_SQL, claims
from tracemill.session import Scratch
from tracemill.sources.nets import PetriNet, read_nets


def compare_groups(log: DataFrame, attribute: str, net: PetriNet) -> DataFrame:
    """Volume, speed, rework, main variant and mean alignment fitness of the cases of each value of an attribute.

    A case counts for every value that one of its events has; events without a value name none.
    """
    groups = log.where(F.col(attribute).isNotNull()).select(CASE, attribute).distinct()
    rows = cases(log).select(CASE, "n_events", "duration_us", "variant").join(groups, CASE)
    rows = Scratch(log.sparkSession, "groups").store(rows)
    speed = aggregate_with_quantiles(
        rows, [attribute], "duration_us", {"median_s": 0.5, "p90_s": 0.9},
        F.count("*").alias("n_cases"), F.sum("n_events").alias("n_events"), unit=MICROS_PER_SECOND,
    )
    by_variant = rows.groupBy(attribute, "variant").agg(F.count("*").alias("n"))
    fitness = align_variants(rows.select("variant").distinct(), net).select("variant", "fitness")
    n, total = F.col("n"), F.sum("n")
    main = F.min(F.struct((-n).alias("less"), "variant"))
    followed = by_variant.join(fitness, "variant").groupBy(attribute).agg(
        F.count("*").alias("n_variants"),
        (F.sum(F.when(F.size(F.array_distinct("variant")) < F.size("variant"), n).otherwise(0)) / total).alias("rework_share"),
        main["variant"].alias("top_variant"),
        (-main["less"] / total).alias("top_share"),
        (F.sum(n * F.col("fitness")) / total).alias("mean_fitness"),
    )
    return speed.join(followed, attribute).select(
        attribute, "n_cases", "n_events", "n_variants", "median_s", "p90_s", "rework_share", "top_variant", "top_share", "mean_fitness"
    )


def compare_business_lines(spark, data_dir) -> DataFrame:
    """The claim process of each line of business, measured against the normative net."""
    return compare_groups(claims(spark, data_dir), "line_of_business", read_nets(spark, data_dir)["claims_normative"])


def onboard(log: DataFrame, top_k: int = 10, tail_ratio: float = 5.0) -> DataFrame:
    """Size, top-k variant coverage, median and p90 case duration and a long-tail flag."""
    size = log.agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct(ACTIVITY).alias("n_activities"))
    v = variants(log)
    vt = v.agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n_cases").alias("n_cases"))
    top = v.orderBy(F.desc("n_cases"), F.asc("variant")).limit(top_k).agg(F.sum("n_cases").alias("top_cases"))
    d = aggregate_with_quantiles(case_spans(log), [], "duration_us", {"p50_s": 0.5, "p90_s": 0.9}, unit=MICROS_PER_SECOND)
    j = one_row(size, vt, top, d)
    return j.select(
        F.coalesce("n_cases", F.lit(0)).cast("bigint").alias("n_cases"),
        "n_events",
        "n_activities",
        "n_variants",
        F.try_divide(F.col("top_cases"), F.col("n_cases")).alias("top10_coverage"),
        "p50_s",
        "p90_s",
        F.coalesce(F.when(F.col("p50_s") > 0, F.col("p90_s") / F.col("p50_s") > tail_ratio), F.lit(False)).alias("long_tail"),
    )


def bottlenecks(log: DataFrame, k: int = 3) -> DataFrame:
    """The k variants with the highest median duration and the k edges with the highest mean gap."""
    per_variant = aggregate_with_quantiles(
        cases(log), ["variant"], "duration_us", {"value_s": 0.5}, F.count(F.lit(1)).alias("n"), unit=MICROS_PER_SECOND
    )
    vorder = [F.desc("value_s"), F.desc("n"), F.asc("variant")]
    top_v = per_variant.orderBy(*vorder).limit(k).select(
        F.lit("variant").alias("kind"), F.row_number().over(Window.orderBy(*vorder)).alias("rank"), "variant", "n", "value_s"
    )
    edges = (
        directly_follows(log)
        .withColumn("gap_us", F.unix_micros("target_ts") - F.unix_micros("source_ts"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n"), (F.avg("gap_us") / 1e6).alias("value_s"))
    )
    eorder = [F.desc("value_s"), F.asc("source"), F.asc("target")]
    top_e = edges.orderBy(*eorder).limit(k).select(
        F.lit("edge").alias("kind"),
        F.row_number().over(Window.orderBy(*eorder)).alias("rank"),
        F.array("source", "target").alias("variant"),
        "n",
        "value_s",
    )
    return top_v.unionByName(top_e)


def variant_exploration(log: DataFrame, k: int = 5) -> DataFrame:
    """Top k variants with share, running coverage and whether an activity repeats."""
    v = variants(log)
    total = v.agg(F.sum("n_cases").alias("_total"))
    order = [F.desc("n_cases"), F.asc("variant")]
    top = v.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    j = one_row(top, total).withColumn("share", F.col("n_cases") / F.col("_total"))
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        "rank",
        "variant",
        "n_cases",
        "share",
        F.sum("share").over(running).alias("coverage"),
        (F.size(F.array_distinct("variant")) < F.size("variant")).alias("rework"),
    )


def approx_duration_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Case-duration p50/p90/p99 from a mergeable quantile sketch (rank error <= n / accuracy)."""
    c = case_spans(log)
    return c.agg(
        F.count(F.lit(1)).alias("n_cases"),
        (F.percentile_approx("duration_us", [0.5, 0.9, 0.99], accuracy)).alias("q"),
    ).select(
        "n_cases",
        (F.col("q")[0] / 1e6).alias("p50_s"),
        (F.col("q")[1] / 1e6).alias("p90_s"),
        (F.col("q")[2] / 1e6).alias("p99_s"),
    )


def approx_variant_count(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact case count and a HyperLogLog++ estimate of the distinct variants."""
    c = cases(log).select(CASE, F.xxhash64(F.col("variant")).alias("h"))
    return c.agg(F.count(F.lit(1)).alias("n_cases"), F.approx_count_distinct("h", rsd).alias("n_variants"))


def organizational_report(log: DataFrame, top_k: int = 10, n_roles: int = 5, min_share: float = 0.5) -> DataFrame:
    """Who works with whom, in one table with a ``section`` per finding.

    ``handoff``: the strongest handovers of work (rank, source, target, n);
    ``source`` and ``sink``: resources that only hand work over or only receive
    it; ``role``: the largest roles (rank, activities, n resources, n events);
    ``dominant``: resources doing more than ``min_share`` of an activity
    edge's source events (source and target activities, resource, share).
    """
    cols = ["section", "rank", "source", "target", "resource", "activities", "n", "share"]

    def shape(df: DataFrame, **given) -> DataFrame:
        types = {
            "rank": "int", "source": "string", "target": "string", "resource": "string",
            "activities": "array<string>", "n": "bigint", "share": "double",
        }
        out = [F.lit(given.pop("section")).alias("section")]
        for c in cols[1:]:
            out.append((given[c] if c in given else F.lit(None)).cast(types[c]).alias(c))
        return df.select(*out)

    hs = org.handover_summary(log, top_k)
    handoffs = shape(hs.where(F.col("kind") == "top"), section="handoff", rank=F.col("rank"), source=F.col("source"),
                     target=F.col("target"), n=F.col("n"))
    sources = shape(hs.where(F.col("kind") == "source"), section="source", resource=F.col("source"))
    sinks = shape(hs.where(F.col("kind") == "sink"), section="sink", resource=F.col("target"))
    per_role = org.organizational_roles(log, top_k=n_roles).groupBy("role_rank", "activities").agg(
        F.count(F.lit(1)).alias("n_resources"), F.sum("n_events").alias("n_events")
    )
    per_role = one_row(per_role, log.agg(F.count("resource").alias("n_all")))
    roles = shape(per_role, section="role", rank=F.col("role_rank"), activities=F.col("activities"),
                  n=F.col("n_resources"), share=F.col("n_events") / F.col("n_all"))
    dom = shape(org.dominant_handover_resources(log, min_share), section="dominant", source=F.col("source"),
                target=F.col("target"), resource=F.col("resource"), n=F.col("n_resource"), share=F.col("share"))
    return handoffs.unionByName(sources).unionByName(sinks).unionByName(roles).unionByName(dom)


def workload_by_week(log: DataFrame) -> DataFrame:
    """Workload per resource and calendar week (weeks start on Monday, UTC).

    Events and distinct cases of every resource in every week it worked, and
    its rank in that week by events (ties by resource). Events without a
    resource are left out. Partial aggregations only, so a resource doing a
    large share of the work is no hot spot; the rank window holds one week.
    """
    r = log.where(F.col("resource").isNotNull()).withColumn("week_start", F.date_trunc("week", "ts"))
    per = r.groupBy("resource", "week_start").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct(CASE).alias("n_cases")
    )
    w = Window.partitionBy("week_start").orderBy(F.desc("n_events"), F.asc("resource"))
    return per.select("week_start", "resource", "n_events", "n_cases", F.row_number().over(w).alias("rank_in_week"))


# ---------------------------------------------------------------- jobs


def onboard_claim_log(spark, data_dir):
    """First look at the claim log: size, top-10 coverage, median and p90 duration, long-tail flag."""
    return onboard(claims(spark, data_dir))


def bottleneck_analysis(spark, data_dir):
    """The three slowest sequences by median duration and the three slowest edges by mean wait."""
    return bottlenecks(claims(spark, data_dir), 3)


def variant_exploration_job(spark, data_dir):
    """Top five sequences with share, running coverage and whether they repeat an activity."""
    return variant_exploration(claims(spark, data_dir), 5)


def approx_case_duration_quantiles(spark, data_dir):
    """Case-duration quantiles from a mergeable sketch, for very large logs."""
    return approx_duration_quantiles(claims(spark, data_dir))


def approx_variant_count_job(spark, data_dir):
    """Estimated number of distinct sequences (HyperLogLog), for very large logs."""
    return approx_variant_count(claims(spark, data_dir))


def resource_workload(spark, data_dir):
    """Events and cases per resource and week, with each resource's rank in its week."""
    return workload_by_week(claims(spark, data_dir))


def organizational_analysis(spark, data_dir):
    """Organizational report: handoffs, sources and sinks, roles, dominant resources."""
    return organizational_report(claims(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

ONBOARD_CLAIM_LOG_SQL = f"""WITH {CLAIM_LOG_SQL},
v AS (SELECT variant, count(*) AS n FROM cases GROUP BY variant),
t AS (SELECT sum(n) AS top FROM (SELECT n FROM v ORDER BY n DESC, variant LIMIT 10)),
d AS (SELECT quantile_cont(duration_us, 0.5) / 1e6 AS p50_s, quantile_cont(duration_us, 0.9) / 1e6 AS p90_s FROM cases)
SELECT (SELECT count(*) FROM cases) AS n_cases, (SELECT count(*) FROM log) AS n_events,
       (SELECT count(DISTINCT activity) FROM log) AS n_activities, (SELECT count(*) FROM v) AS n_variants,
       (SELECT top FROM t) / (SELECT count(*) FROM cases) AS top10_coverage, d.p50_s, d.p90_s,
       coalesce(CASE WHEN d.p50_s > 0 THEN d.p90_s / d.p50_s > 5 END, false) AS long_tail
FROM d"""

BOTTLENECK_ANALYSIS_SQL = f"""WITH {CLAIM_LOG_SQL},
v AS (SELECT variant, count(*) AS n, quantile_cont(duration_us, 0.5) / 1e6 AS value_s FROM cases GROUP BY variant),
e AS (SELECT source, target, count(*) AS n, avg(epoch_us(target_ts) - epoch_us(source_ts)) / 1e6 AS value_s
      FROM pairs GROUP BY 1, 2)
SELECT * FROM (SELECT 'variant' AS kind, CAST(row_number() OVER (ORDER BY value_s DESC, n DESC, variant) AS INTEGER) AS rank,
                      variant, n, value_s FROM v) WHERE rank <= 3
UNION ALL
SELECT * FROM (SELECT 'edge' AS kind, CAST(row_number() OVER (ORDER BY value_s DESC, source, target) AS INTEGER) AS rank,
                      [source, target] AS variant, n, value_s FROM e) WHERE rank <= 3"""

VARIANT_EXPLORATION_SQL = f"""WITH {CLAIM_LOG_SQL},
v AS (SELECT variant, count(*) AS n_cases FROM cases GROUP BY variant),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_cases DESC, variant) AS INTEGER) AS rank, variant, n_cases,
             n_cases / (SELECT sum(n_cases) FROM v) AS share FROM v)
SELECT rank, variant, n_cases, share, sum(share) OVER (ORDER BY rank) AS coverage,
       len(list_distinct(variant)) < len(variant) AS rework
FROM r WHERE rank <= 5"""

RESOURCE_WORKLOAD_SQL = f"""WITH {CLAIM_LOG_SQL},
per AS (SELECT resource, date_trunc('week', ts) AS week_start, count(*) AS n_events, count(DISTINCT case_id) AS n_cases
        FROM log WHERE resource IS NOT NULL GROUP BY 1, 2)
SELECT week_start, resource, n_events, n_cases,
       row_number() OVER (PARTITION BY week_start ORDER BY n_events DESC, resource) AS rank_in_week
FROM per"""
