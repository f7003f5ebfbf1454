"""Jobs over the loan applications exported as XES-style traces (``loan_traces``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracemill.operators.discovery import dfg_edges
from tracemill.operators.stats import case_duration_stats
from tracemill.session import prepare, scratch_dir
from tracemill.sources.xes import FlatLog, as_event_log, flatten_trace_table, read_trace_table


def loan_flat(spark: SparkSession, data_dir: str) -> FlatLog:
    """The loan traces flattened into an event log, with the quarantined rows alongside."""
    prepare(spark)
    return flatten_trace_table(read_trace_table(spark, f"{data_dir.rstrip('/')}/loan_traces.parquet"))


def ingest_loan_xes(spark, data_dir) -> DataFrame:
    """Write the loan event log read from raw XES-style traces, and return it as stored.

    The log, and the traces and events set aside with their reasons, lie in a new folder under the
    session's shared checkpoint folder.
    """
    flat, base = loan_flat(spark, data_dir), scratch_dir(spark, "loan-log")
    flat.quarantined_traces.write.parquet(f"{base}/quarantined_traces")
    flat.quarantined_events.write.parquet(f"{base}/quarantined_events")
    flat.log.write.parquet(f"{base}/log")
    return spark.read.parquet(f"{base}/log")


def loan_directly_follows(spark, data_dir):
    """Directly-follows edge counts of the loan log."""
    return dfg_edges(as_event_log(loan_flat(spark, data_dir).log))


def loan_case_durations(spark, data_dir):
    """Case-duration statistics of the loan log, times normalised to UTC."""
    return case_duration_stats(as_event_log(loan_flat(spark, data_dir).log), (50, 90))


# The flat loan log in SQL: named traces, first export of each case, events with one name and a time.
LOAN_LOG_SQL = """
t AS (SELECT trace_no, source_file, events,
             (list_filter(attributes, lambda a: a.key = 'concept:name'))[1].value AS case_id,
             (list_filter(attributes, lambda a: a.key = 'product'))[1].value AS product,
             TRY_CAST((list_filter(attributes, lambda a: a.key = 'requested_amount'))[1].value AS DOUBLE) AS requested_amount
      FROM loan_traces),
k AS (SELECT * FROM t WHERE case_id IS NOT NULL AND trace_no = (SELECT min(trace_no) FROM t t2 WHERE t2.case_id = t.case_id)),
e AS (SELECT case_id, product, requested_amount, source_file, i - 1 AS position, events[i].attributes AS a
      FROM (SELECT *, unnest(generate_series(1, len(events))) AS i FROM k)),
f AS (SELECT case_id, CAST(position AS INTEGER) AS position,
             list_transform(list_filter(a, lambda x: x.key = 'concept:name'), lambda x: x.value) AS names,
             (list_filter(a, lambda x: x.key = 'time:timestamp'))[1].value AS tv,
             (list_filter(a, lambda x: x.key = 'org:resource'))[1].value AS resource,
             TRY_CAST((list_filter(a, lambda x: x.key = 'amount'))[1].value AS DOUBLE) AS amount,
             TRY_CAST((list_filter(a, lambda x: x.key = 'attempt'))[1].value AS BIGINT) AS attempt,
             product, requested_amount, source_file
      FROM e),
loan AS (SELECT case_id, position, names[1] AS activity, (CAST(tv AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ts,
                resource, amount, attempt, product, requested_amount, source_file
         FROM f WHERE len(names) = 1 AND tv IS NOT NULL)
"""

INGEST_LOAN_XES_SQL = f"WITH {LOAN_LOG_SQL} SELECT * FROM loan"

LOAN_DIRECTLY_FOLLOWS_SQL = f"""WITH {LOAN_LOG_SQL},
p AS (SELECT activity AS source, lead(activity) OVER (PARTITION BY case_id ORDER BY ts, position) AS target FROM loan)
SELECT source, target, count(*) AS n FROM p WHERE target IS NOT NULL GROUP BY 1, 2"""

LOAN_CASE_DURATIONS_SQL = f"""WITH {LOAN_LOG_SQL},
c AS (SELECT case_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS d FROM loan GROUP BY 1)
SELECT count(*) AS n_cases, min(d) / 1e6 AS min_s, max(d) / 1e6 AS max_s, avg(d) / 1e6 AS mean_s,
       quantile_cont(d, 0.5) / 1e6 AS p50_s, quantile_cont(d, 0.9) / 1e6 AS p90_s
FROM c"""
