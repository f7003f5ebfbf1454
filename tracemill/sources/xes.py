"""XES event logs: nested trace rows in, flat event logs out, and XES XML documents.

XES (IEEE 1849) nests events inside traces; every attribute is a typed
``(key, value)`` element. Two inputs are handled:

* tables that already hold one row per exported trace with
  ``attributes: array<struct<key, kind, value>>`` and
  ``events: array<struct<attributes: ...>>`` (:func:`flatten_trace_table`);
* XES XML files, read with Spark's XML source, one ``trace`` element per row
  (:func:`read_xes`), and written back the same way (:func:`write_xes`).

Rows that cannot become events are kept in quarantine tables with a reason
instead of being silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTR = T.StructType([T.StructField("key", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
TRACE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("trace_no", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("attributes", T.ArrayType(ATTR)),
        T.StructField("events", T.ArrayType(T.StructType([T.StructField("attributes", T.ArrayType(ATTR))]))),
    ]
)

# XES attribute keys of the standard extensions used here.
CONCEPT_NAME = "concept:name"
TIME_TIMESTAMP = "time:timestamp"
ORG_RESOURCE = "org:resource"


def _values(attrs: Column | str, key: str) -> Column:
    a = F.col(attrs) if isinstance(attrs, str) else attrs
    return F.transform(F.filter(a, lambda x: x["key"] == F.lit(key)), lambda x: x["value"])


def _first(attrs: Column | str, key: str) -> Column:
    return F.try_element_at(_values(attrs, key), F.lit(1))


def parse_xes_time(value: Column) -> Column:
    """ISO 8601 text with fraction and a 'Z' or +hh:mm offset, as a UTC timestamp."""
    # the cast comes first: it reads nearly all of them, and a pattern that does not match costs an exception each time
    with_fraction = F.try_to_timestamp(value, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    without_fraction = F.try_to_timestamp(value, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.coalesce(value.try_cast("timestamp"), with_fraction, without_fraction)


@dataclass(frozen=True)
class FlatLog:
    """A flattened log plus the traces and events that were set aside."""

    log: DataFrame
    quarantined_traces: DataFrame
    quarantined_events: DataFrame


def read_trace_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACE_TABLE_SCHEMA).parquet(path)


def flatten_trace_table(traces: DataFrame, trace_attrs=("product", "requested_amount")) -> FlatLog:
    """One row per readable event of one kept export of every named trace.

    * A trace's case id is its ``concept:name`` attribute; traces without one
      are quarantined.
    * A case exported several times keeps the export with the smallest
      ``trace_no`` (a partial min aggregation, then a semi-join).
    * An event needs exactly one ``concept:name`` and a ``time:timestamp``;
      others are quarantined. ``position`` is the event's 0-based index in the
      trace as exported.
    """
    named = traces.select(
        "trace_no",
        "source_file",
        _first("attributes", CONCEPT_NAME).alias("case_id"),
        *[_first("attributes", k).alias(k) for k in trace_attrs],
        "events",
    )
    bad_traces = named.where(F.col("case_id").isNull()).select(
        "trace_no", "source_file", F.lit("trace has no concept:name").alias("reason")
    )
    named = named.where(F.col("case_id").isNotNull())
    keep = named.groupBy("case_id").agg(F.min("trace_no").alias("trace_no"))
    kept = named.join(keep, ["case_id", "trace_no"], "left_semi")
    events = kept.select(
        "case_id",
        "trace_no",
        "source_file",
        *trace_attrs,
        F.posexplode("events").alias("position", "event"),
    ).select(
        "case_id",
        "trace_no",
        "source_file",
        *trace_attrs,
        F.col("position").cast("int").alias("position"),
        _values("event.attributes", CONCEPT_NAME).alias("_names"),
        _first("event.attributes", TIME_TIMESTAMP).alias("_time"),
        _first("event.attributes", ORG_RESOURCE).alias("resource"),
        _first("event.attributes", "amount").alias("_amount"),
        _first("event.attributes", "attempt").alias("_attempt"),
    )
    reason = (
        F.when(F.size("_names") == 0, "event has no concept:name")
        .when(F.size("_names") > 1, "event repeats concept:name")
        .when(F.col("_time").isNull(), "event has no time:timestamp")
    )
    events = events.withColumn("ts", parse_xes_time(F.col("_time")))
    reason = reason.when(F.col("ts").isNull(), "unreadable time:timestamp")
    events = events.withColumn("reason", reason)
    bad_events = events.where(F.col("reason").isNotNull()).select("case_id", "trace_no", "source_file", "position", "reason")
    good = events.where(F.col("reason").isNull())
    log = good.select(
        "case_id",
        "position",
        F.try_element_at(F.col("_names"), F.lit(1)).alias("activity"),
        "ts",
        "resource",
        F.col("_amount").try_cast("double").alias("amount"),
        F.col("_attempt").try_cast("bigint").alias("attempt"),
        *[F.col(k).try_cast("double").alias(k) if k == "requested_amount" else F.col(k) for k in trace_attrs],
        "source_file",
    )
    return FlatLog(log, bad_traces, bad_events)


def as_event_log(flat: DataFrame) -> DataFrame:
    """The flat XES rows under the log contract: ``seq`` is the position in the trace."""
    return flat.withColumn("seq", F.col("position").cast("bigint"))


# ---------------------------------------------------------------- XES XML documents

_KV = T.ArrayType(T.StructType([T.StructField("_key", T.StringType()), T.StructField("_value", T.StringType())]))
XES_XML_SCHEMA = T.StructType(
    [
        T.StructField("string", _KV),
        T.StructField("date", _KV),
        T.StructField("int", _KV),
        T.StructField("float", _KV),
        T.StructField("boolean", _KV),
        T.StructField(
            "event",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("string", _KV),
                        T.StructField("date", _KV),
                        T.StructField("int", _KV),
                        T.StructField("float", _KV),
                        T.StructField("boolean", _KV),
                    ]
                )
            ),
        ),
    ]
)


def _first_values(attrs: str, *without: str) -> Column:
    """Map of attribute keys to values as text; of a repeated key the first value counts."""
    others = F.filter(attrs, lambda x: ~x["key"].isin(*without))
    keys = F.array_distinct(F.transform(others, lambda x: x["key"]))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.filter(others, lambda x: x["key"] == k)[0]["value"]))


#: The elements that hold typed attributes.
ATTRIBUTE_KINDS = ("string", "date", "int", "float", "boolean")


def read_xes_traces(spark: SparkSession, path: str) -> DataFrame:
    """Read XES XML (plain or .gz), one row per trace: its typed attributes ``trace`` and those of its ``events``."""
    traces = (
        spark.read.format("xml").option("rowTag", "trace").option("ignoreSurroundingSpaces", False).option("recursiveFileLookup", True)
        .schema(XES_XML_SCHEMA).load(path)
    )

    def typed(c, kind):
        empty = F.array().cast("array<struct<_key:string,_value:string>>")
        return F.transform(
            F.coalesce(c[kind], empty),
            lambda a: F.named_struct(F.lit("key"), a["_key"], F.lit("kind"), F.lit(kind), F.lit("value"), a["_value"]),
        )

    own = F.flatten(F.array(*[typed(F.struct(*[F.col(k) for k in ATTRIBUTE_KINDS]), k) for k in ATTRIBUTE_KINDS]))
    events = F.transform("event", lambda e: F.flatten(F.array(*[typed(e, k) for k in ATTRIBUTE_KINDS])))
    return traces.select(own.alias("trace"), events.alias("events"))


def read_xes(spark: SparkSession, path: str) -> DataFrame:
    """Read XES XML (plain or .gz) into a flat log: one row per event.

    Columns: case_id, position, activity, ts, resource, and as maps of text
    attributes (all others of the event) and trace_attributes (those of its trace).
    """
    rows = read_xes_traces(spark, path).select(F.col("trace").alias("t"), F.posexplode("events").alias("position", "a"))
    return rows.select(
        _first("t", CONCEPT_NAME).alias("case_id"),
        F.col("position").cast("int").alias("position"),
        _first("a", CONCEPT_NAME).alias("activity"),
        parse_xes_time(_first("a", TIME_TIMESTAMP)).alias("ts"),
        _first("a", ORG_RESOURCE).alias("resource"),
        _first_values("a", CONCEPT_NAME, TIME_TIMESTAMP, ORG_RESOURCE).alias("attributes"),
        _first_values("t", CONCEPT_NAME).alias("trace_attributes"),
    )


def xes_traces(log: DataFrame) -> DataFrame:
    """One nested row per case, events in (ts, seq) order, shaped for the XML writer."""
    ev = log.select(
        "case_id",
        "ts",
        "seq",
        F.struct(
            F.array_compact(
                F.array(
                    F.struct(F.lit(CONCEPT_NAME).alias("_key"), F.col("activity").alias("_value")),
                    F.when(
                        F.col("resource").isNotNull(),
                        F.struct(F.lit(ORG_RESOURCE).alias("_key"), F.col("resource").alias("_value")),
                    ),
                )
            ).alias("string"),
            F.array(
                F.struct(
                    F.lit(TIME_TIMESTAMP).alias("_key"),
                    F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("_value"),
                )
            ).alias("date"),
        ).alias("event"),
    )
    per_case = ev.groupBy("case_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "seq", "event"))).alias("evs"),
    )
    return per_case.select(
        F.array(F.struct(F.lit(CONCEPT_NAME).alias("_key"), F.col("case_id").alias("_value"))).alias("string"),
        F.transform("evs", lambda e: e["event"]).alias("event"),
    )


def write_xes(log: DataFrame, path: str) -> None:
    """Write a log as XES documents (one per output part), ``<log>`` holding ``<trace>`` rows."""
    (
        xes_traces(log)
        .write.mode("errorifexists")
        .format("xml")
        .option("rootTag", 'log xes.version="1.0" xmlns="http://www.xes-standard.org/"')
        .option("rowTag", "trace")
        .save(path)
    )


def written_cases(spark: SparkSession, path: str) -> DataFrame:
    """Read XES documents back: one row per trace with its event count and first and last time."""
    flat = read_xes(spark, path)
    return flat.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )

