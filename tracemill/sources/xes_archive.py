"""Lossless XES archives: every column of a log as a typed attribute, in plain and compressed documents.

A document holds the traces of many cases. Its lines are written in order, one event each, and the first and last
event of a trace and of a document also carry the tags around them, so no task holds more than a few events at a
time, however long a case is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.log import ACTIVITY, CASE, RESOURCE, SEQ, TS
from tracemill.session import Scratch
from tracemill.sources.xes import CONCEPT_NAME, ORG_RESOURCE, TIME_TIMESTAMP, parse_xes_time, read_xes_traces

EVENTS_PER_DOCUMENT = 100_000

#: Attribute keys of the standard extensions; other columns keep their names.
STANDARD_KEYS = {ACTIVITY: CONCEPT_NAME, TS: TIME_TIMESTAMP, RESOURCE: ORG_RESOURCE}

#: The XES type of each column type.
KIND_OF_TYPE = {"string": "string", "timestamp": "date", "double": "float", "float": "float", "bigint": "int", "int": "int", "boolean": "boolean"}
TYPE_OF_KIND = {"string": "string", "date": "timestamp", "float": "double", "int": "bigint", "boolean": "boolean"}

#: Characters that XML 1.0 cannot hold, and those that an attribute must escape to keep them.
NOT_XML = r"[^\x{9}\x{A}\x{D}\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\t": "&#9;", "\n": "&#10;", "\r": "&#13;"}

HEADER = '<?xml version="1.0" encoding="UTF-8"?><log xes.version="1.0" xmlns="http://www.xes-standard.org/">'


def escaped(text: Column) -> Column:
    """Text as it stands inside the quotes of an XML attribute."""
    text = F.regexp_replace(text, NOT_XML, "")
    for character, entity in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _attribute(log: DataFrame, column: str) -> Column:
    """A column as one typed XES attribute; nothing where it is null."""
    kind = KIND_OF_TYPE.get(dict(log.dtypes)[column])
    if kind is None:
        raise ValueError(f"column {column!r} has no XES type: {dict(log.dtypes)[column]}")
    value = F.col(f"`{column}`")
    if kind == "date":
        text = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    else:
        text = escaped(value) if kind == "string" else value.cast("string")
    key = escaped(F.lit(STANDARD_KEYS.get(column, column)))
    return F.coalesce(F.concat(F.lit(f'<{kind} key="'), key, F.lit('" value="'), text, F.lit('"/>')), F.lit(""))


def xes_lines(log: DataFrame, documents: int, trace_columns: tuple[str, ...] = ()) -> DataFrame:
    """The log as lines of XML, one event each, with the number of their ``document``.

    A document's lines belong in the order of ``(case_id, ts, seq)``. Events without a case are in no trace. Rows are
    dealt by document once, which also brings each case together to find the values that its events share.
    """
    rows = log.where(F.col(CASE).isNotNull()).withColumn("document", F.pmod(F.xxhash64(CASE), F.lit(documents)).cast("int"))
    case = Window.partitionBy("document", CASE)
    shared = {c: F.col(f"_shared_{c}") for c in trace_columns}
    same = {f"_shared_{c}": F.coalesce((F.count(c).over(case) == F.count("*").over(case)) & (F.min(c).over(case) == F.max(c).over(case)), F.lit(False)) for c in trace_columns}
    own = [F.when(~shared[c], _attribute(log, c)).otherwise("") if c in shared else _attribute(log, c) for c in log.columns if c != CASE]
    trace = [F.when(shared[c], _attribute(log, c)).otherwise("") for c in trace_columns]
    name = F.concat(F.lit(f'<trace><string key="{CONCEPT_NAME}" value="'), escaped(F.col(CASE)), F.lit('"/>'))
    order = Window.partitionBy("document").orderBy(CASE, TS, SEQ)
    before, after = F.lag(CASE).over(order), F.lead(CASE).over(order)
    text = F.concat(
        F.when(before.isNull(), HEADER).otherwise(""),
        F.when(before.eqNullSafe(F.col(CASE)), "").otherwise(F.concat(name, *trace)),
        F.lit("<event>"), *own, F.lit("</event>"),
        F.when(after.eqNullSafe(F.col(CASE)), "").otherwise("</trace>"),
        F.when(after.isNull(), "</log>").otherwise(""),
    )
    return rows.withColumns(same).withColumn("line", text)


def write_xes_archive(log: DataFrame, path: str, trace_columns: tuple[str, ...] = (), events_per_document: int = EVENTS_PER_DOCUMENT) -> int:
    """Write a log with all its columns into a new folder; returns the number of documents asked for.

    Each case is one trace, its events ordered by ``(ts, seq)``. A column of ``trace_columns`` is written once for
    the trace where all its events share a value. Nulls are left out. Every second document is compressed
    (``.xes.gz``), the others are plain (``.xes``).
    """
    documents = max(2, -(-log.count() // events_per_document))
    rows = xes_lines(log, documents, trace_columns)
    for part, codec in enumerate(("none", "gzip")):
        lines = rows.where(F.col("document") % 2 == part).sortWithinPartitions("document", CASE, TS, SEQ)
        # one text column, written as it is: no line holds a quote or separator character of the writer
        writer = lines.select("document", "line").write.partitionBy("document").mode("errorifexists")
        writer.options(extension="xes", compression=codec, quote="\x01", sep="\x02", escapeQuotes=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{path}/{codec}")
    return documents


def read_xes_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read XES documents, plain or compressed, with a typed column for each attribute in them.

    One row per event: ``case_id``, ``position`` (from 0 in its trace) and the attributes of the event and, copied
    to each event, of its trace. An event's own attribute hides the trace's. The type of a column is the one that
    the documents declare; where they declare several it is text.

    The documents are parsed once, into a stored table: one task has to read a whole compressed document, while the
    table's rows are dealt evenly.
    """
    traces = Scratch(spark, "xes-traces").store(read_xes_traces(spark, path))
    rows = traces.select(F.col("trace").alias("shared"), F.posexplode("events").alias("position", "own"))
    found = traces.select(F.explode(F.array_distinct(F.transform(F.concat(F.filter("trace", lambda a: a["key"] != CONCEPT_NAME), F.flatten("events")), lambda a: F.struct(a["key"].alias("key"), a["kind"].alias("kind"))))).alias("a"))
    kinds = found.select("a.*").groupBy("key").agg(F.min("kind").alias("kind"), F.max("kind").alias("other")).orderBy("key").collect()  # as many as the log has columns

    def first(attributes: str, key: str) -> Column:
        return F.get(F.filter(attributes, lambda a: a["key"] == key), F.lit(0))["value"]

    columns = []
    names = {key: column for column, key in STANDARD_KEYS.items()}
    for row in kinds:
        own = first("own", row["key"])
        text = own if row["key"] == CONCEPT_NAME else F.coalesce(own, first("shared", row["key"]))
        kind = row["kind"] if row["kind"] == row["other"] else "string"
        value = parse_xes_time(text) if kind == "date" else text.try_cast(TYPE_OF_KIND[kind])
        columns.append(value.alias(names.get(row["key"], row["key"])))
    return rows.select(first("shared", CONCEPT_NAME).alias(CASE), F.col("position").cast("int").alias("position"), *columns)
