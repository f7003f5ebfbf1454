"""Object-centric event logs (OCEL 2.0): three tables, cleaned and linked.

``events(event_id, activity, ts, ...)``, ``objects(object_id, object_type, ...)``
and ``relations(event_id, object_id, qualifier)``. Cleaning drops events
without a timestamp, counts an object listed twice once, keeps each distinct
link once and quarantines links whose event or object is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.session import Scratch

OC_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("order_total", T.DoubleType()),
    ]
)
OC_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
    ]
)
OC_RELATIONS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("qualifier", T.StringType()),
    ]
)

LINK_COLUMNS = ("event_id", "object_id", "qualifier", "activity", "ts", "object_type")


@dataclass(frozen=True)
class OCEL:
    """An object-centric log as three DataFrames.

    ``relations`` may hold more of the ``LINK_COLUMNS`` than its own three; operators then need not look them up.
    ``whole`` is the log that a filter took these links from. It holds the same details of them, and looking them up
    there spares running the filter again for the events and objects that it left.
    """

    events: DataFrame
    objects: DataFrame
    relations: DataFrame
    whole: OCEL | None = None

    def links(self) -> DataFrame:
        """One row per link with its event's activity and time and its object's type."""
        if set(LINK_COLUMNS) <= set(self.relations.columns):
            return self.relations.select(*LINK_COLUMNS)
        source = self.whole or self
        ev = source.events.select("event_id", "activity", "ts")
        ob = source.objects.select("object_id", "object_type")
        return self.relations.join(ev, "event_id").join(ob, "object_id").select(*LINK_COLUMNS)


def read_raw_ocel(spark: SparkSession, data_dir: str, prefix: str = "oc_") -> OCEL:
    base = data_dir.rstrip("/")
    return OCEL(
        spark.read.schema(OC_EVENTS_SCHEMA).parquet(f"{base}/{prefix}events.parquet"),
        spark.read.schema(OC_OBJECTS_SCHEMA).parquet(f"{base}/{prefix}objects.parquet"),
        spark.read.schema(OC_RELATIONS_SCHEMA).parquet(f"{base}/{prefix}relations.parquet"),
    )


def _valid_links(raw: OCEL, events: DataFrame, objects: DataFrame, *details: str) -> DataFrame:
    """Distinct links whose event and object exist, with ``details`` of the object.

    Events come last: the links are then dealt by event, which also serves to find repeated ones.
    """
    known = raw.relations.select("event_id", "object_id", "qualifier").join(objects.select("object_id", *details), "object_id")
    valid = known.join(events.select("event_id"), "event_id", "left_semi")
    return valid.select("event_id", "object_id", "qualifier", *details).distinct()


def clean_ocel(raw: OCEL) -> OCEL:
    """Drop events without ts, dedupe objects and links, drop links to a missing event or object."""
    events = raw.events.where(F.col("ts").isNotNull() & F.col("event_id").isNotNull())
    objects = raw.objects.where(F.col("object_id").isNotNull()).dropDuplicates(["object_id"])
    return OCEL(events, objects, _valid_links(raw, events, objects))


def clean_stored_ocel(raw: OCEL) -> OCEL:
    """The log of :func:`clean_ocel` for jobs that go through its links repeatedly: they are stored once, with their details."""
    o = clean_ocel(raw)
    links = _valid_links(raw, o.events, o.objects, "object_type").join(o.events.select("event_id", "activity", "ts"), "event_id")
    return OCEL(o.events, o.objects, Scratch(links.sparkSession, "order-links").store(links.select(*LINK_COLUMNS)))


def quarantined_links(raw: OCEL) -> DataFrame:
    """Distinct links whose event (missing or without ts) or object is absent, with a reason."""
    events = raw.events.where(F.col("ts").isNotNull()).select("event_id", F.lit(True).alias("_e"))
    objects = raw.objects.select("object_id").distinct().withColumn("_o", F.lit(True))
    rel = raw.relations.select("event_id", "object_id", "qualifier").distinct()
    j = rel.join(events, "event_id", "left").join(objects, "object_id", "left")
    reason = F.when(F.col("_e").isNull() & F.col("_o").isNull(), "missing event and object").when(
        F.col("_e").isNull(), "missing event"
    ).when(F.col("_o").isNull(), "missing object")
    return j.where(reason.isNotNull()).select("event_id", "object_id", "qualifier", reason.alias("reason"))


def load_order_ocel(spark: SparkSession, data_dir: str) -> OCEL:
    return clean_ocel(read_raw_ocel(spark, data_dir))


def ocel_counts(o: OCEL) -> dict:
    return {
        "events": o.events.count(),
        "objects": o.objects.count(),
        "links": o.relations.count(),
    }


def ingest_ocel(spark: SparkSession, data_dir: str, target: str) -> tuple[OCEL, dict]:
    """Clean the order log, write events, objects and relations plus the quarantine as tables.

    Returns the log read back from the written tables and a report of counts
    before and after cleaning.
    """
    raw = read_raw_ocel(spark, data_dir)
    clean = clean_ocel(raw)
    base = target.rstrip("/")
    clean.events.write.mode("errorifexists").parquet(f"{base}/events")
    clean.objects.write.mode("errorifexists").parquet(f"{base}/objects")
    clean.relations.write.mode("errorifexists").parquet(f"{base}/relations")
    quarantined_links(raw).write.mode("errorifexists").parquet(f"{base}/quarantine_links")
    stored = OCEL(
        spark.read.parquet(f"{base}/events"),
        spark.read.parquet(f"{base}/objects"),
        spark.read.parquet(f"{base}/relations"),
    )
    report = {"before": ocel_counts(raw), "after": ocel_counts(stored), "quarantined_links": spark.read.parquet(f"{base}/quarantine_links").count()}
    return stored, report
