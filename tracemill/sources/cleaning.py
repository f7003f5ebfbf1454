"""Repair of a raw event log before mining: one row per event, one spelling per activity.

People and systems write the same activity with other spaces or capitals, and a model would then show one step as
several. All spellings of a label that differ in nothing else are replaced by the one used most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.log import ACTIVITY, SEQ
from tracemill.sources.claims import claim_log, null_role, read_claim_events

CLEANING_REPORT = "rows_in long, dropped_null_role long, repeated_rows long, rows_out long"


def label_key(label: Column) -> Column:
    """What all spellings of a label have in common: white space and case, as Unicode defines them, don't count."""
    return F.lower(F.btrim(F.regexp_replace(label, r"(?U)\s+", " ")))


def one_row_per_event(log: DataFrame) -> DataFrame:
    """One row of each event id: the least one, so that a repeated task chooses the same."""
    rest = [c for c in log.columns if c != SEQ]
    return log.groupBy(SEQ).agg(F.min(F.struct(*rest)).alias("row")).select(SEQ, "row.*")


def replaced_spellings(log: DataFrame) -> DataFrame:
    """Labels to replace: ``(spelling, replacement, n_events)``; of equally frequent ones the smallest text stays."""
    labels = log.groupBy(ACTIVITY).agg(F.count("*").alias("n_events")).withColumn("key", label_key(F.col(ACTIVITY)))
    best = F.min(F.struct(-F.col("n_events"), F.col(ACTIVITY).alias("label"))).over(Window.partitionBy("key"))
    return labels.select(F.col(ACTIVITY).alias("spelling"), best["label"].alias("replacement"), "n_events").where(F.col("spelling") != F.col("replacement"))


def clean_claim_log(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Clean raw claim events and return the log as written to ``target``/log.

    Beside it lie ``spellings`` (each replaced label with its replacement and number of events), ``report`` (rows
    read, dropped for a null role, removed as repeats, kept) and ``events``, the log before labels were replaced.
    The log keeps every event's own label as ``recorded_activity``.
    """
    raw, base = read_claim_events(spark, source), target.rstrip("/")
    one_row_per_event(claim_log(raw)).write.parquet(f"{base}/events")
    events = spark.read.parquet(f"{base}/events")
    replaced_spellings(events).write.parquet(f"{base}/spellings")
    # read back, the table has a known size, by which Spark decides whether to broadcast it
    spellings = spark.read.parquet(f"{base}/spellings").select(F.col("spelling").alias("recorded_activity"), "replacement")

    recorded = events.withColumnRenamed(ACTIVITY, "recorded_activity").join(spellings, "recorded_activity", "left")
    label = F.coalesce("replacement", "recorded_activity").alias(ACTIVITY)
    columns = ["ts", "resource", "line_of_business", "amount", "crp", "note"]
    recorded.select(SEQ, "case_id", label, "recorded_activity", *columns).write.parquet(f"{base}/log")

    rows_in, dropped = raw.agg(F.count("*"), F.count_if(null_role(raw))).first()
    rows_out = events.count()
    spark.createDataFrame([(rows_in, dropped, rows_in - dropped - rows_out, rows_out)], CLEANING_REPORT).write.parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/log")
