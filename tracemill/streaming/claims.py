"""Streaming jobs over claim events arriving as files (Structured Streaming).

Both jobs read a folder that receives claim-event Parquet files, in arrival
order, keep their state in the stream's checkpoint folder and upsert their
result into an :class:`~tracemill.streaming.tables.UpsertTable`. A restart
with the same checkpoint and table resumes where it stopped: offsets and
state come from the checkpoint, and a replayed micro-batch is recognised by
its id and not applied twice.

* Hourly activity counts: a streaming aggregation on a one-hour tumbling
  window of event time. There is no watermark, because a row arriving days
  late must still update its window; the state holds one row per (hour,
  activity), which grows with the time span, not with the events.
* Directly-follows counts: a streaming aggregation keeps each case's events.
  When events arrive, late ones included, the case's consecutive pairs in the
  order of ``(ts, event_id)`` count again and those it had before are taken
  back; each micro-batch adds the changes to the edge table. The state holds
  one case's events, bounded by the case length.
* First deviations: the same state, judged against a Petri net. A case's flag
  is written only when it changes, and late events may withdraw it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.petri import NetFollower
from tracemill.session import ship_package
from tracemill.sources.claims import CLAIM_EVENTS_SCHEMA
from tracemill.sources.nets import PetriNet
from tracemill.streaming.tables import LatestRows, UpsertTable

HOURLY_SCHEMA = "window_start timestamp, activity string, n_events bigint"
EDGE_SCHEMA = "source string, target string, n bigint"
FLAG_SCHEMA = "case_id string, position int, activity string, ts timestamp, seq bigint"


def _once(batch: DataFrame, apply) -> None:
    """Apply an upsert to a micro-batch computed once (the upsert reads it more than once)."""
    batch.persist()
    try:
        apply(batch)
    finally:
        batch.unpersist()


def claim_event_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """The raw claim events of ``folder`` as a stream, a few files per micro-batch."""
    return spark.readStream.schema(CLAIM_EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def hourly_activity_counts(events: DataFrame) -> DataFrame:
    """Events per one-hour window of event time and activity (rows without activity or time are skipped)."""
    valid = events.where(F.col("activity").isNotNull() & F.col("ts").isNotNull())
    return valid.groupBy(F.window("ts", "1 hour").alias("w"), "activity").agg(F.count(F.lit(1)).alias("n_events")).select(
        F.col("w.start").alias("window_start"), "activity", "n_events"
    )


def run_hourly_activity_counts(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Run the hourly counts over every file now in ``folder`` and return the upserted table."""
    table = UpsertTable(spark, table_path, HOURLY_SCHEMA, ["window_start", "activity"])
    counts = hourly_activity_counts(claim_event_stream(spark, folder, files_per_trigger))
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _once(df, lambda d: table.replace_rows(d, batch_id)))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def case_histories(events: DataFrame) -> DataFrame:
    """Per micro-batch, each case that got events: its ordered ``events`` so far, and those ``earlier`` than this batch.

    A streaming aggregation keeps the events of a case, each with the time of the micro-batch that brought it. Spark
    logs that time before it runs the batch, so a repeated batch finds the same earlier events.
    """
    valid = events.where(F.col("case_id").isNotNull() & F.col("activity").isNotNull() & F.col("ts").isNotNull())
    rows = valid.select("case_id", F.unix_micros("ts").alias("ts_us"), F.col("event_id").alias("seq"), "activity", F.current_timestamp().alias("batch"))
    kept = rows.groupBy("case_id").agg(F.collect_list(F.struct("ts_us", "seq", "activity", "batch")).alias("events"))
    ordered = kept.select("case_id", F.array_sort("events").alias("events"), F.current_timestamp().alias("batch"))
    return ordered.select("case_id", "events", F.filter("events", lambda e: e["batch"] != F.col("batch")).alias("earlier"))


def directly_follows_changes(events: DataFrame) -> DataFrame:
    """Per micro-batch, the directly-follows pairs of every case with new events: those it has now count 1, those it had before -1."""

    def pairs(of: str, delta: int) -> Column:
        steps = F.transform(of, lambda e: e["activity"])
        both = F.arrays_zip(F.slice(steps, 1, F.greatest(F.size(of) - 1, F.lit(0))).alias("source"), F.slice(steps, 2, F.size(of)).alias("target"))
        return F.transform(both, lambda p: F.struct(p["source"].alias("source"), p["target"].alias("target"), F.lit(delta).cast("long").alias("delta")))

    changes = case_histories(events).select(F.explode(F.concat(pairs("events", 1), pairs("earlier", -1))).alias("pair"))
    return changes.select("pair.*")


def run_directly_follows(
    spark: SparkSession, folder: str, table_path: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Run the directly-follows counts over every file now in ``folder`` and return the edge table."""
    table = UpsertTable(spark, table_path, EDGE_SCHEMA, ["source", "target"])
    changes = directly_follows_changes(claim_event_stream(spark, folder, files_per_trigger))
    query = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _once(df, lambda d: table.add_counts(d, "n", batch_id)))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


#: The position of a flag that later events withdrew.
WITHDRAWN = -1


def deviation_changes(events: DataFrame, net: PetriNet) -> DataFrame:
    """Per micro-batch, each case whose first deviation from the net is new, has moved or is gone.

    Columns as in the result table; a case that deviates no longer has the position ``WITHDRAWN``.
    """

    @F.pandas_udf("int")
    def deviation(traces: Iterator[pd.Series]) -> Iterator[pd.Series]:
        follower = NetFollower(net)
        for part in traces:
            yield pd.Series([follower.first_deviation(list(trace)) for trace in part], dtype="Int32")

    def event(of: str, place: str) -> Column:
        return F.when(F.col(place).isNotNull(), F.get(of, F.col(place)).dropFields("batch"))

    ship_package(events.sparkSession)
    judged = case_histories(events).select("*", *[deviation(F.transform(c, lambda e: e["activity"])).alias(name) for c, name in (("events", "now"), ("earlier", "before"))])
    flags = judged.select("case_id", "now", "before", event("events", "now").alias("event"), event("earlier", "before").alias("old"))
    moved = flags.where(~(F.col("now").eqNullSafe(F.col("before")) & F.col("event").eqNullSafe(F.col("old"))))
    return moved.select("case_id", F.coalesce("now", F.lit(WITHDRAWN)).alias("position"), "event.activity", F.timestamp_micros("event.ts_us").alias("ts"), "event.seq")


def run_first_deviations(
    spark: SparkSession, folder: str, net: PetriNet, table_path: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Judge every file now in ``folder`` and return the first event of each case that the net does not allow."""
    table = LatestRows(spark, table_path, FLAG_SCHEMA, "case_id")
    query = (
        deviation_changes(claim_event_stream(spark, folder, files_per_trigger), net)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: table.add(df, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read().where(F.col("position") != WITHDRAWN)
