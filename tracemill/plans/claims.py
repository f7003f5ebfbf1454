"""Jobs over the insurance-claim event log (``claim_events`` in a data folder).

Each job takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns a lazy DataFrame. The SQL constants next to the jobs state
the same results in plain SQL over the raw tables; the test-suite runs them on
DuckDB and compares.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tracemill.functions.log import FILTER_OUTPUT
from tracemill.operators import discovery, filters, org, profiles, stats, waiting
from tracemill.session import prepare, scratch_dir
from tracemill.sources.claims import INGEST_REPORT, load_claim_log
from tracemill.sources.claims import ingest_claim_log as write_claim_log
from tracemill.sources.cleaning import clean_claim_log as write_clean_log

# The first quarter of 2025, both ends inclusive, used by the time filters.
WINDOW_START = datetime(2025, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
WINDOW_END = datetime(2025, 3, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)

# The claim process without deviations, in order.
HAPPY_PATH = [
    "Register Claim",
    "Check Coverage",
    "Assess Damage",
    "Calculate Payout",
    "Approve Payout",
    "Pay Claim",
    "Notify Customer",
    "Close Claim",
]

# The payout segment timed by the performance spectrum.
PAYOUT_SEGMENT = ["Calculate Payout", "Approve Payout", "Pay Claim"]

# Cases shown by the case detail job; the last id does not exist.
DETAIL_CASES = ["CLM-0000000007", "CLM-0000000042", "CLM-9999999999"]

SERVICE_ACCOUNT = "svc-claimbot"

# A claim is slow when it takes thirty days or longer.
SLOW_SECONDS = 30 * 24 * 3600


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim log of a data folder: claim_events mapped to the log contract, rows with a null role dropped."""
    prepare(spark)
    return load_claim_log(spark, f"{data_dir.rstrip('/')}/claim_events.parquet")


def _out(df: DataFrame) -> DataFrame:
    return df.select(*FILTER_OUTPUT)


# ---------------------------------------------------------------- summaries


def ingest_claim_log(spark, data_dir):
    """Write the validated claim log and return it as stored.

    Every event with a case, activity and time, seq = event id, NaN amounts as null. The table lies in the
    session's shared checkpoint folder, with the counts of rows read, kept and dropped beside it.
    """
    prepare(spark)
    base = scratch_dir(spark, "claim-log")
    log, report = write_claim_log(spark, f"{data_dir.rstrip('/')}/claim_events.parquet", f"{base}/log")
    spark.createDataFrame([(report.rows_in, report.rows_out, report.dropped_null_role)], INGEST_REPORT).write.parquet(f"{base}/report")
    return log


def clean_claim_log(spark, data_dir):
    """The claim log with one row per event and one spelling per activity, written with reports of the changes.

    The tables lie in a new folder under the session's shared checkpoint folder.
    """
    prepare(spark)
    return write_clean_log(spark, f"{data_dir.rstrip('/')}/claim_events.parquet", scratch_dir(spark, "clean-claim-log"))


def describe_log(spark, data_dir):
    """One-row overview: cases, events, activities, the first activity names and the time range."""
    return stats.describe_log(claims(spark, data_dir))


def variant_counts(spark, data_dir):
    """The 20 most frequent activity sequences with their case counts, and how many sequences exist."""
    return stats.variant_counts(claims(spark, data_dir), 20)


def start_end_activities(spark, data_dir):
    """How many cases start and how many end with each activity."""
    return stats.start_end_activities(claims(spark, data_dir))


def case_duration_stats(spark, data_dir):
    """Spread of case durations: count, min, max, mean, median and upper percentiles."""
    return stats.case_duration_stats(claims(spark, data_dir))


def cycle_time(spark, data_dir):
    """Average time between consecutive case completions."""
    return stats.cycle_time(claims(spark, data_dir))


def sample_first_cases(spark, data_dir):
    """The five earliest-starting cases, with the total number of cases."""
    return stats.sample_first_cases(claims(spark, data_dir), 5)


def longest_shortest_cases(spark, data_dir):
    """The five cases with the most events and the five with the fewest."""
    return stats.longest_shortest_cases(claims(spark, data_dir), 5)


def rework_activities(spark, data_dir):
    """Activities repeated within a case, with the number of cases that repeat them."""
    return stats.rework_activities(claims(spark, data_dir))


def daily_backlog(spark, data_dir):
    """For the end of each day, the claims waiting after each activity and how long they have waited."""
    return waiting.daily_backlog(claims(spark, data_dir))


def slow_claims_analysis(spark, data_dir):
    """What claims of thirty days or longer have more or less often than others, and where their time goes."""
    return waiting.slow_case_profile(claims(spark, data_dir), SLOW_SECONDS, ["resource", "line_of_business"])


# ---------------------------------------------------------------- filters


def filter_top_variants(spark, data_dir):
    """The events of the cases following one of the three most frequent sequences."""
    return _out(filters.filter_variants(claims(spark, data_dir), top_k=3))


def filter_named_variant(spark, data_dir):
    """The events of every case except those following the happy path exactly."""
    return _out(filters.filter_variants(claims(spark, data_dir), variants_list=[HAPPY_PATH], retain=False))


def filter_events_in_window(spark, data_dir):
    """The events inside the first quarter of 2025; cases may be cut."""
    return _out(filters.filter_time_range(claims(spark, data_dir), WINDOW_START, WINDOW_END, "events"))


def filter_cases_contained(spark, data_dir):
    """Whole cases lying entirely inside the first quarter of 2025."""
    return _out(filters.filter_time_range(claims(spark, data_dir), WINDOW_START, WINDOW_END, "traces_contained"))


def filter_cases_intersecting(spark, data_dir):
    """Whole cases with at least one event inside the first quarter of 2025."""
    return _out(filters.filter_time_range(claims(spark, data_dir), WINDOW_START, WINDOW_END, "traces_intersecting"))


def filter_cases_starting_in(spark, data_dir):
    """Whole cases whose first event falls in the first quarter of 2025."""
    return _out(filters.filter_time_range(claims(spark, data_dir), WINDOW_START, WINDOW_END, "traces_starting_in"))


def filter_cases_completing_in(spark, data_dir):
    """Whole cases whose last event falls in the first quarter of 2025."""
    return _out(filters.filter_time_range(claims(spark, data_dir), WINDOW_START, WINDOW_END, "traces_completing_in"))


def filter_events_by_attribute(spark, data_dir):
    """The log without the events done by the service account."""
    return _out(filters.filter_attribute_values(claims(spark, data_dir), "resource", [SERVICE_ACCOUNT], retain=False, level="event"))


def filter_cases_by_attribute(spark, data_dir):
    """Whole cases that contain a reopening."""
    return _out(filters.filter_attribute_values(claims(spark, data_dir), "activity", ["Reopen Claim"], retain=True, level="case"))


def filter_case_size(spark, data_dir):
    """Cases having between 5 and 10 events."""
    return _out(filters.filter_case_size(claims(spark, data_dir), 5, 10))


def filter_case_performance(spark, data_dir):
    """Cases lasting between one and thirty days."""
    return _out(filters.filter_case_performance(claims(spark, data_dir), 86400, 2592000))


def filter_impact(spark, data_dir):
    """Cases and events before and after the first-quarter event filter."""
    log = claims(spark, data_dir)
    return filters.filter_impact(log, filters.filter_time_range(log, WINDOW_START, WINDOW_END, "events"))


# ---------------------------------------------------------------- profiles


def case_feature_table(spark, data_dir):
    """Per-case features in long form: activity counts, directly-follows counts and duration."""
    return profiles.case_feature_table(claims(spark, data_dir))


def attribute_profile(spark, data_dir):
    """Value profile of the log's attributes: top values of text ones, quantiles of numeric ones."""
    return profiles.attribute_profile(claims(spark, data_dir))


def variant_performance(spark, data_dir):
    """Every activity sequence with its case count and mean, median and p90 case duration."""
    return profiles.variant_performance(claims(spark, data_dir))


def dfg_performance(spark, data_dir):
    """Every directly-follows edge with its frequency and waiting-time statistics."""
    return profiles.dfg_performance(claims(spark, data_dir))


def case_detail(spark, data_dir):
    """The ordered events of a few chosen cases with their non-missing attributes."""
    return profiles.case_detail(claims(spark, data_dir), DETAIL_CASES, attributes=("resource", "amount", "note"))


def latest_events(spark, data_dir):
    """The fifty most recent events, newest first."""
    return profiles.latest_events(claims(spark, data_dir), 50)


def dotted_chart_counts(spark, data_dir):
    """Dotted-chart data: events per day and activity."""
    return profiles.dotted_chart_counts(claims(spark, data_dir))


def performance_spectrum(spark, data_dir):
    """Per-case timings of the payout segment: Calculate, Approve, Pay."""
    return profiles.performance_spectrum(claims(spark, data_dir), PAYOUT_SEGMENT)


# ---------------------------------------------------------------- graphs


def directly_follows_graph(spark, data_dir):
    """Directly-follows edge counts with start and end activity counts."""
    return discovery.directly_follows_graph(claims(spark, data_dir))


def heuristics_dependency_graph(spark, data_dir):
    """Directly-follows pairs whose heuristics dependency measure reaches 0.5."""
    return discovery.heuristics_dependency_graph(claims(spark, data_dir), 0.5)


def temporal_profile(spark, data_dir):
    """Mean and spread of the time between every ordered pair of activities within cases."""
    return discovery.temporal_profile(claims(spark, data_dir))


def temporal_deviations(spark, data_dir):
    """Pairs of events in a case whose distance is over six standard deviations from the usual one."""
    return discovery.temporal_deviations(claims(spark, data_dir), 6.0)


def two_step_loops(spark, data_dir):
    """Pairs of activities between which cases go back and forth."""
    return discovery.two_step_loops(claims(spark, data_dir))


def partial_order_variants(spark, data_dir):
    """Activity sequences of the claim log, those that differ in the order of concurrent activities as one."""
    return discovery.partial_order_variants(claims(spark, data_dir))


# ---------------------------------------------------------------- organization


def handover_network(spark, data_dir):
    """Who passes a case directly to whom, with counts and shares."""
    return org.handover_network(claims(spark, data_dir))


def handover_network_decay(spark, data_dir):
    """Handovers counted over any distance, weighted by 0.5 per extra step."""
    return org.handover_network_decay(claims(spark, data_dir), beta=0.5)


def handover_summary(spark, data_dir):
    """The ten strongest handovers, resources that only hand over and those that only receive."""
    return org.handover_summary(claims(spark, data_dir), 10)


def working_together_network(spark, data_dir):
    """Pairs of resources that worked on the same cases, with counts and shares."""
    return org.working_together_network(claims(spark, data_dir))


def subcontracting_network(spark, data_dir):
    """A hands a case to B and gets it back at the next step."""
    return org.subcontracting_network(claims(spark, data_dir), 2)


def network_summaries(spark, data_dir):
    """Size, strongest connections, pure sources and pure sinks of three networks of the claim log's resources."""
    log = claims(spark, data_dir)
    return org.summarize_networks(
        {
            "handover": org.handover_network(log),
            "working_together": org.working_together_network(log),
            "subcontracting": org.subcontracting_network(log, 2),
        }
    )


def resource_similarity(spark, data_dir):
    """Pearson correlation of resources' activity count profiles, for every pair."""
    return org.resource_similarity(claims(spark, data_dir))


def organizational_roles(spark, data_dir):
    """Roles as clusters of activities done by similar resources, with each resource's weight."""
    return org.organizational_roles(claims(spark, data_dir), 0.65, 5)


def dominant_handover_resources(spark, data_dir):
    """Per activity edge, resources doing more than half of its source events."""
    return org.dominant_handover_resources(claims(spark, data_dir), 0.5)


# ---------------------------------------------------------------- reference SQL

# The claim log in SQL: null roles dropped, NaN amounts as null, UTC timestamps.
CLAIM_LOG_SQL = """
log AS (
  SELECT case_id, activity, (ts AT TIME ZONE 'UTC') AS ts, event_id AS seq, resource, line_of_business,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         CASE WHEN isnan(crp) THEN NULL ELSE crp END AS crp, note
  FROM claim_events
  WHERE case_id IS NOT NULL AND activity IS NOT NULL AND ts IS NOT NULL
),
cases AS (
  SELECT case_id, count(*) AS n_events, min(ts) AS start_ts, max(ts) AS end_ts,
         (epoch_us(max(ts)) - epoch_us(min(ts))) AS duration_us,
         list(activity ORDER BY ts, seq) AS variant
  FROM log GROUP BY case_id
),
pairs AS (
  SELECT * FROM (
    SELECT case_id, activity AS source, lead(activity) OVER w AS target, resource AS source_resource,
           ts AS source_ts, lead(ts) OVER w AS target_ts
    FROM log WINDOW w AS (PARTITION BY case_id ORDER BY ts, seq)
  ) WHERE target IS NOT NULL
)
"""

WINDOW_SQL = "TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 23:59:59.999999'"

FILTER_COLUMNS_SQL = "SELECT case_id, activity, ts, seq, resource FROM log"

INGEST_CLAIM_LOG_SQL = f"WITH {CLAIM_LOG_SQL} SELECT case_id, activity, ts, seq, resource, line_of_business, amount, crp, note FROM log"

DESCRIBE_LOG_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT count(DISTINCT case_id) AS n_cases, count(*) AS n_events, count(DISTINCT activity) AS n_activities,
       list_slice(list_sort(list(DISTINCT activity)), 1, 20) AS activities, min(ts) AS min_ts, max(ts) AS max_ts
FROM log"""

VARIANT_COUNTS_SQL = f"""WITH {CLAIM_LOG_SQL},
v AS (SELECT variant, count(*) AS n_cases FROM cases GROUP BY variant)
SELECT CAST(row_number() OVER (ORDER BY n_cases DESC, variant) AS INTEGER) AS rank, variant, n_cases,
       (SELECT count(*) FROM v) AS n_variants
FROM v ORDER BY n_cases DESC, variant LIMIT 20"""

START_END_ACTIVITIES_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT 'start' AS kind, variant[1] AS activity, count(*) AS n_cases FROM cases GROUP BY 2
UNION ALL
SELECT 'end' AS kind, variant[-1] AS activity, count(*) AS n_cases FROM cases GROUP BY 2"""

CASE_DURATION_STATS_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT count(*) AS n_cases, min(duration_us) / 1e6 AS min_s, max(duration_us) / 1e6 AS max_s,
       avg(duration_us) / 1e6 AS mean_s,
       quantile_cont(duration_us, 0.5) / 1e6 AS p50_s, quantile_cont(duration_us, 0.75) / 1e6 AS p75_s,
       quantile_cont(duration_us, 0.9) / 1e6 AS p90_s, quantile_cont(duration_us, 0.95) / 1e6 AS p95_s,
       quantile_cont(duration_us, 0.99) / 1e6 AS p99_s
FROM cases"""

CYCLE_TIME_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT count(*) AS n_cases,
       CASE WHEN count(*) >= 2 THEN (epoch_us(max(end_ts)) - epoch_us(min(end_ts))) / 1e6 / (count(*) - 1) END AS cycle_time_s
FROM cases"""

SAMPLE_FIRST_CASES_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT CAST(row_number() OVER (ORDER BY start_ts, case_id) AS INTEGER) AS rank, case_id, start_ts, n_events,
       (SELECT count(*) FROM cases) AS n_total_cases
FROM cases ORDER BY start_ts, case_id LIMIT 5"""

LONGEST_SHORTEST_CASES_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT * FROM (SELECT 'longest' AS kind, CAST(row_number() OVER (ORDER BY n_events DESC, case_id) AS INTEGER) AS rank,
                      case_id, n_events FROM cases) WHERE rank <= 5
UNION ALL
SELECT * FROM (SELECT 'shortest' AS kind, CAST(row_number() OVER (ORDER BY n_events, case_id) AS INTEGER) AS rank,
                      case_id, n_events FROM cases) WHERE rank <= 5"""

REWORK_ACTIVITIES_SQL = f"""WITH {CLAIM_LOG_SQL},
k AS (SELECT case_id, activity, count(*) AS k FROM log GROUP BY 1, 2)
SELECT activity, count(*) AS n_cases_with, count(*) FILTER (WHERE k >= 2) AS n_cases_repeated, max(k) AS max_in_case
FROM k GROUP BY activity HAVING max(k) >= 2"""

FILTER_TOP_VARIANTS_SQL = f"""WITH {CLAIM_LOG_SQL},
v AS (SELECT variant, count(*) AS n FROM cases GROUP BY variant ORDER BY n DESC, variant LIMIT 3)
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM cases WHERE variant IN (SELECT variant FROM v))"""

FILTER_NAMED_VARIANT_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM cases WHERE variant <> ['Register Claim', 'Check Coverage',
  'Assess Damage', 'Calculate Payout', 'Approve Payout', 'Pay Claim', 'Notify Customer', 'Close Claim'])"""

FILTER_EVENTS_IN_WINDOW_SQL = f"WITH {CLAIM_LOG_SQL} {FILTER_COLUMNS_SQL} WHERE ts BETWEEN {WINDOW_SQL}"

FILTER_CASES_CONTAINED_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM cases WHERE start_ts BETWEEN {WINDOW_SQL} AND end_ts BETWEEN {WINDOW_SQL})"""

FILTER_CASES_INTERSECTING_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM log WHERE ts BETWEEN {WINDOW_SQL})"""

FILTER_CASES_STARTING_IN_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM cases WHERE start_ts BETWEEN {WINDOW_SQL})"""

FILTER_CASES_COMPLETING_IN_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM cases WHERE end_ts BETWEEN {WINDOW_SQL})"""

FILTER_EVENTS_BY_ATTRIBUTE_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE resource IS NULL OR resource <> 'svc-claimbot'"""

FILTER_CASES_BY_ATTRIBUTE_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM log WHERE activity = 'Reopen Claim')"""

FILTER_CASE_SIZE_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM cases WHERE n_events BETWEEN 5 AND 10)"""

FILTER_CASE_PERFORMANCE_SQL = f"""WITH {CLAIM_LOG_SQL}
{FILTER_COLUMNS_SQL} WHERE case_id IN (SELECT case_id FROM cases WHERE duration_us BETWEEN 86400000000 AND 2592000000000)"""

FILTER_IMPACT_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT (SELECT count(DISTINCT case_id) FROM log) AS cases_before, (SELECT count(*) FROM log) AS events_before,
       (SELECT count(DISTINCT case_id) FROM log WHERE ts BETWEEN {WINDOW_SQL}) AS cases_after,
       (SELECT count(*) FROM log WHERE ts BETWEEN {WINDOW_SQL}) AS events_after"""

CASE_FEATURE_TABLE_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT case_id, 'act:' || activity AS feature, CAST(count(*) AS DOUBLE) AS value FROM log GROUP BY case_id, activity
UNION ALL
SELECT case_id, 'df:' || source || '->' || target, CAST(count(*) AS DOUBLE) FROM pairs GROUP BY case_id, source, target
UNION ALL
SELECT case_id, 'duration_s', duration_us / 1e6 FROM cases"""

ATTRIBUTE_PROFILE_SQL = f"""WITH {CLAIM_LOG_SQL},
t AS (SELECT 'resource' AS attribute, resource AS item FROM log
      UNION ALL SELECT 'line_of_business', line_of_business FROM log),
tc AS (SELECT attribute, item, count(*) AS n FROM t WHERE item IS NOT NULL GROUP BY 1, 2),
tr AS (SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY n DESC, item) AS r FROM tc),
nv AS (SELECT 'amount' AS attribute, amount AS v FROM log UNION ALL SELECT 'crp', crp FROM log),
ns AS (SELECT attribute, count(*) FILTER (WHERE v IS NULL) AS n_null, count(v) AS n, min(v) AS mn,
              quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS mx
       FROM nv GROUP BY attribute)
SELECT attribute, item, n, CAST(NULL AS DOUBLE) AS x FROM tr WHERE r <= 5
UNION ALL SELECT attribute, 'null', count(*) FILTER (WHERE item IS NULL), CAST(NULL AS DOUBLE) FROM t GROUP BY attribute
UNION ALL SELECT attribute, 'null', n_null, CAST(NULL AS DOUBLE) FROM ns
UNION ALL SELECT attribute, 'min', n, mn FROM ns
UNION ALL SELECT attribute, 'p25', n, p25 FROM ns
UNION ALL SELECT attribute, 'p50', n, p50 FROM ns
UNION ALL SELECT attribute, 'p75', n, p75 FROM ns
UNION ALL SELECT attribute, 'max', n, mx FROM ns"""

VARIANT_PERFORMANCE_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT variant, count(*) AS n_cases, avg(duration_us) / 1e6 AS mean_s,
       quantile_cont(duration_us, 0.5) / 1e6 AS median_s, quantile_cont(duration_us, 0.9) / 1e6 AS p90_s
FROM cases GROUP BY variant"""

DFG_PERFORMANCE_SQL = f"""WITH {CLAIM_LOG_SQL},
g AS (SELECT source, target, epoch_us(target_ts) - epoch_us(source_ts) AS gap_us FROM pairs)
SELECT source, target, count(*) AS n, avg(gap_us) / 1e6 AS mean_s, quantile_cont(gap_us, 0.5) / 1e6 AS median_s,
       min(gap_us) / 1e6 AS min_s, max(gap_us) / 1e6 AS max_s, coalesce(stddev_samp(gap_us / 1e6), 0.0) AS std_s
FROM g GROUP BY source, target"""

CASE_DETAIL_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT case_id, CAST(row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS INTEGER) AS position,
       activity, ts, resource, amount, note
FROM log WHERE case_id IN ('CLM-0000000007', 'CLM-0000000042', 'CLM-9999999999')"""

LATEST_EVENTS_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT CAST(row_number() OVER (ORDER BY ts DESC, seq DESC) AS INTEGER) AS rank, case_id, activity, ts, seq, resource
FROM log ORDER BY ts DESC, seq DESC LIMIT 50"""

DOTTED_CHART_COUNTS_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT CAST(ts AS DATE) AS day, activity, count(*) AS n_events, count(DISTINCT case_id) AS n_cases
FROM log GROUP BY 1, 2"""

PERFORMANCE_SPECTRUM_SQL = f"""WITH {CLAIM_LOG_SQL},
k AS (SELECT case_id, ts, seq, activity FROM log WHERE activity IN ('Calculate Payout', 'Approve Payout', 'Pay Claim')),
s AS (SELECT case_id, ts, seq, activity AS a0, lead(activity, 1) OVER w AS a1, lead(activity, 2) OVER w AS a2,
             lead(ts, 1) OVER w AS ts1, lead(ts, 2) OVER w AS ts2
      FROM k WINDOW w AS (PARTITION BY case_id ORDER BY ts, seq)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS INTEGER) AS run_no FROM s
      WHERE a0 = 'Calculate Payout' AND a1 = 'Approve Payout' AND a2 = 'Pay Claim')
SELECT case_id, run_no, 1 AS segment, ts AS start_ts, ts1 AS end_ts, (epoch_us(ts1) - epoch_us(ts)) / 1e6 AS gap_s FROM r
UNION ALL
SELECT case_id, run_no, 2, ts1, ts2, (epoch_us(ts2) - epoch_us(ts1)) / 1e6 FROM r"""

DIRECTLY_FOLLOWS_GRAPH_SQL = f"""WITH {CLAIM_LOG_SQL}
SELECT 'edge' AS kind, source, target, count(*) AS n FROM pairs GROUP BY source, target
UNION ALL SELECT 'start', NULL, variant[1], count(*) FROM cases GROUP BY variant[1]
UNION ALL SELECT 'end', variant[-1], NULL, count(*) FROM cases GROUP BY variant[-1]"""

HEURISTICS_DEPENDENCY_GRAPH_SQL = f"""WITH {CLAIM_LOG_SQL},
e AS (SELECT source, target, count(*) AS n FROM pairs GROUP BY 1, 2),
j AS (SELECT e.source, e.target, e.n, coalesce(r.n, 0) AS n_reverse FROM e LEFT JOIN e r ON r.source = e.target AND r.target = e.source),
d AS (SELECT *, CASE WHEN source = target THEN n / (n + 1.0) ELSE (n - n_reverse) / (n + n_reverse + 1.0) END AS dependency FROM j)
SELECT source, target, n, n_reverse, dependency FROM d WHERE dependency >= 0.5"""

TEMPORAL_PROFILE_SQL = f"""WITH {CLAIM_LOG_SQL},
p AS (SELECT case_id, activity, epoch_us(ts) AS t, row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS pos FROM log),
g AS (SELECT a.activity AS source, b.activity AS target, (b.t - a.t) / 1e6 AS gap
      FROM p a JOIN p b ON a.case_id = b.case_id AND a.pos < b.pos)
SELECT source, target, count(*) AS n, avg(gap) AS mean_s, coalesce(stddev_samp(gap), 0.0) AS std_s FROM g GROUP BY 1, 2"""

_RESOURCE_LOG_SQL = """r AS (SELECT case_id, ts, seq, activity, resource FROM log WHERE resource IS NOT NULL),
h AS (SELECT * FROM (SELECT resource AS source, lead(resource) OVER (PARTITION BY case_id ORDER BY ts, seq) AS target FROM r)
      WHERE target IS NOT NULL),
hc AS (SELECT source, target, count(*) AS n FROM h GROUP BY 1, 2)"""

HANDOVER_NETWORK_SQL = f"""WITH {CLAIM_LOG_SQL}, {_RESOURCE_LOG_SQL}
SELECT source, target, n, n / (SELECT sum(n) FROM hc) AS weight FROM hc"""

HANDOVER_NETWORK_DECAY_SQL = f"""WITH {CLAIM_LOG_SQL}, {_RESOURCE_LOG_SQL},
p AS (SELECT case_id, resource, row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) AS pos FROM r),
s AS (SELECT a.resource AS source, b.resource AS target, sum(power(0.5, b.pos - a.pos - 1)) AS score
      FROM p a JOIN p b ON a.case_id = b.case_id AND a.pos < b.pos GROUP BY 1, 2)
SELECT source, target, score, score / (SELECT sum(score) FROM s) AS weight FROM s WHERE score > 0"""

HANDOVER_SUMMARY_SQL = f"""WITH {CLAIM_LOG_SQL}, {_RESOURCE_LOG_SQL}
SELECT * FROM (SELECT 'top' AS kind, CAST(row_number() OVER (ORDER BY n DESC, source, target) AS INTEGER) AS rank,
                      source, target, n FROM hc) WHERE rank <= 10
UNION ALL
SELECT DISTINCT 'source', CAST(NULL AS INTEGER), source, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM hc
WHERE source NOT IN (SELECT target FROM hc)
UNION ALL
SELECT DISTINCT 'sink', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), target, CAST(NULL AS BIGINT) FROM hc
WHERE target NOT IN (SELECT source FROM hc)"""

WORKING_TOGETHER_NETWORK_SQL = f"""WITH {CLAIM_LOG_SQL},
cr AS (SELECT DISTINCT case_id, resource FROM log WHERE resource IS NOT NULL),
c AS (SELECT a.resource AS source, b.resource AS target, count(*) AS n FROM cr a JOIN cr b
      ON a.case_id = b.case_id AND a.resource <> b.resource GROUP BY 1, 2)
SELECT source, target, n, n / (SELECT count(DISTINCT case_id) FROM log) AS weight FROM c"""

SUBCONTRACTING_NETWORK_SQL = f"""WITH {CLAIM_LOG_SQL},
r AS (SELECT case_id, ts, seq, resource FROM log WHERE resource IS NOT NULL),
s AS (SELECT resource AS r0, lead(resource, 1) OVER w AS r1, lead(resource, 2) OVER w AS r2
      FROM r WINDOW w AS (PARTITION BY case_id ORDER BY ts, seq)),
c AS (SELECT r0 AS source, r1 AS target, count(*) AS n FROM s WHERE r2 = r0 AND r1 <> r0 GROUP BY 1, 2)
SELECT source, target, n, n / (SELECT count(DISTINCT case_id) FROM log) AS weight FROM c"""

RESOURCE_SIMILARITY_SQL = f"""WITH {CLAIM_LOG_SQL},
c AS (SELECT resource, activity, CAST(count(*) AS DOUBLE) AS c FROM log WHERE resource IS NOT NULL GROUP BY 1, 2),
m AS (SELECT CAST(count(DISTINCT activity) AS DOUBLE) AS m FROM c),
per AS (SELECT resource, sum(c) AS sx, sum(c * c) AS sxx FROM c GROUP BY 1),
d AS (SELECT a.resource AS source, b.resource AS target, sum(a.c * b.c) AS sxy FROM c a JOIN c b
      ON a.activity = b.activity AND a.resource < b.resource GROUP BY 1, 2),
p AS (SELECT a.resource AS source, b.resource AS target, a.sx AS sa, a.sxx AS saa, b.sx AS sb, b.sxx AS sbb
      FROM per a JOIN per b ON a.resource < b.resource),
q AS (SELECT p.*, coalesce(d.sxy, 0.0) AS sxy, m.m FROM p LEFT JOIN d USING (source, target), m)
SELECT source, target,
       CASE WHEN m * saa - sa * sa <= 0 OR m * sbb - sb * sb <= 0 THEN NULL
            ELSE (m * sxy - sa * sb) / sqrt((m * saa - sa * sa) * (m * sbb - sb * sb)) END AS similarity
FROM q"""

DOMINANT_HANDOVER_RESOURCES_SQL = f"""WITH {CLAIM_LOG_SQL},
per AS (SELECT source, target, source_resource AS resource, count(*) AS n_resource FROM pairs GROUP BY 1, 2, 3),
e AS (SELECT source, target, sum(n_resource) AS n_edge FROM per GROUP BY 1, 2)
SELECT per.source, per.target, resource, n_edge, n_resource, n_resource / n_edge AS share
FROM per JOIN e USING (source, target) WHERE resource IS NOT NULL AND n_resource / n_edge > 0.5"""

TWO_STEP_LOOPS_SQL = f"""WITH {CLAIM_LOG_SQL},
s AS (SELECT case_id, activity AS x, lead(activity) OVER w AS y, lead(activity, 2) OVER w AS z
      FROM log WINDOW w AS (PARTITION BY case_id ORDER BY ts, seq)),
l AS (SELECT least(x, y) AS a, greatest(x, y) AS b, x < y AS is_aba, case_id FROM s WHERE x = z AND x <> y)
SELECT a, b, count(*) FILTER (WHERE is_aba) AS n_aba, count(*) FILTER (WHERE NOT is_aba) AS n_bab,
       count(DISTINCT case_id) AS n_cases, count(*) / (count(*) + 1) AS dependency
FROM l GROUP BY a, b"""

TEMPORAL_DEVIATIONS_SQL = f"""WITH profile AS ({TEMPORAL_PROFILE_SQL}), {CLAIM_LOG_SQL},
q AS (SELECT case_id, activity, epoch_us(ts) AS t, CAST(row_number() OVER (PARTITION BY case_id ORDER BY ts, seq) - 1 AS INTEGER) AS pos FROM log),
gaps AS (SELECT a.case_id, a.pos AS source_position, b.pos AS target_position, a.activity AS source, b.activity AS target,
                (b.t - a.t) / 1e6 AS gap_s FROM q a JOIN q b ON a.case_id = b.case_id AND a.pos < b.pos)
SELECT case_id, source_position, target_position, source, target, gap_s, mean_s, std_s, (gap_s - mean_s) / std_s AS deviation
FROM gaps JOIN profile USING (source, target) WHERE std_s > 0 AND abs(gap_s - mean_s) > 6 * std_s"""

NETWORK_SUMMARIES_SQL = f"""WITH links AS (
  SELECT 'handover' AS network, * FROM ({HANDOVER_NETWORK_SQL})
  UNION ALL SELECT 'working_together', * FROM ({WORKING_TOGETHER_NETWORK_SQL})
  UNION ALL SELECT 'subcontracting', * FROM ({SUBCONTRACTING_NETWORK_SQL})),
names AS (SELECT unnest(['handover', 'working_together', 'subcontracting']) AS network),
ends AS (SELECT network, source AS r FROM links UNION SELECT network, target FROM links),
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY network ORDER BY n DESC, source, target) AS INTEGER) AS rank FROM links)
SELECT network, 'resources' AS kind, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS target,
       count(r) AS n, CAST(NULL AS DOUBLE) AS weight FROM names LEFT JOIN ends USING (network) GROUP BY network
UNION ALL SELECT network, 'connections', NULL, NULL, NULL, count(source), NULL FROM names LEFT JOIN links USING (network) GROUP BY network
UNION ALL SELECT network, 'top', rank, source, target, n, weight FROM top WHERE rank <= 10
UNION ALL SELECT DISTINCT network, 'source', NULL, source, NULL, NULL, NULL FROM links
          WHERE (network, source) NOT IN (SELECT (network, target) FROM links)
UNION ALL SELECT DISTINCT network, 'sink', NULL, NULL, target, NULL, NULL FROM links
          WHERE (network, target) NOT IN (SELECT (network, source) FROM links)"""

CLEAN_CLAIM_LOG_SQL = f"""WITH {CLAIM_LOG_SQL},
once AS (SELECT DISTINCT ON (seq) * FROM log ORDER BY ALL),
labels AS (SELECT activity, lower(trim(regexp_replace(activity, '[\\t-\\r\\x{{85}}\\p{{Z}}]+', ' ', 'g'))) AS key, count(*) AS n
           FROM once GROUP BY 1),
spelled AS (SELECT activity AS recorded_activity, first(activity) OVER (PARTITION BY key ORDER BY n DESC, activity) AS activity FROM labels)
SELECT seq, case_id, s.activity, recorded_activity, ts, resource, line_of_business, amount, crp, note
FROM once JOIN spelled s ON once.activity = recorded_activity"""

DAILY_BACKLOG_SQL = f"""WITH {CLAIM_LOG_SQL},
p AS (SELECT activity, ts, lead(ts) OVER (PARTITION BY case_id ORDER BY ts, seq) AS next_ts FROM log),
m AS (SELECT activity, ts, unnest(generate_series(date_trunc('day', ts) + INTERVAL 1 DAY, next_ts, INTERVAL 1 DAY)) AS midnight
      FROM p WHERE next_ts IS NOT NULL)
SELECT CAST(midnight - INTERVAL 1 DAY AS DATE) AS day, activity, count(*) AS n_waiting,
       avg(epoch_us(midnight) - epoch_us(ts)) / 1e6 AS mean_wait_s, max(epoch_us(midnight) - epoch_us(ts)) / 1e6 AS max_wait_s
FROM m GROUP BY 1, 2"""

SLOW_CLAIMS_ANALYSIS_SQL = f"""WITH {CLAIM_LOG_SQL},
c AS (SELECT case_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS d, d >= 2592000000000 AS slow FROM log GROUP BY 1),
p AS (SELECT case_id, activity, lead(activity) OVER w AS target, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS gap
      FROM log WINDOW w AS (PARTITION BY case_id ORDER BY ts, seq)),
v AS (SELECT DISTINCT 'activity' AS kind, activity AS item, NULL AS target, case_id, NULL::BIGINT AS gap FROM log
      UNION ALL SELECT DISTINCT 'resource', resource, NULL, case_id, NULL FROM log WHERE resource IS NOT NULL
      UNION ALL SELECT DISTINCT 'line_of_business', line_of_business, NULL, case_id, NULL FROM log WHERE line_of_business IS NOT NULL
      UNION ALL SELECT 'edge', activity, target, case_id, sum(gap) FROM p WHERE target IS NOT NULL GROUP BY ALL),
t AS (SELECT count(*) FILTER (slow) AS ns, count(*) FILTER (NOT slow) AS nr, sum(d) FILTER (slow) AS ds, sum(d) FILTER (NOT slow) AS dr FROM c)
SELECT kind, item, target, count(*) FILTER (slow) AS n_slow, count(*) FILTER (NOT slow) AS n_rest,
       count(*) FILTER (slow) / nullif(any_value(ns), 0) AS slow_share, count(*) FILTER (NOT slow) / nullif(any_value(nr), 0) AS rest_share,
       CASE WHEN kind = 'edge' THEN coalesce(sum(gap) FILTER (slow), 0) / nullif(any_value(ds), 0) END AS slow_time_share,
       CASE WHEN kind = 'edge' THEN coalesce(sum(gap) FILTER (NOT slow), 0) / nullif(any_value(dr), 0) END AS rest_time_share
FROM v JOIN c USING (case_id), t GROUP BY 1, 2, 3"""
