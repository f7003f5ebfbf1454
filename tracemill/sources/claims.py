"""Flat event logs: read raw event tables, assign the roles, validate, store.

The loader maps any table to the log contract (case_id, activity, ts, seq, ...).
Rows with a null role are the only ones removed; exact repeats stay separate
events, text is kept byte for byte and NaN in numeric attributes becomes null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.functions.log import ACTIVITY, CASE, SEQ, TS

CLAIM_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("resource", T.StringType()),
        T.StructField("line_of_business", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("crp", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

CLAIM_LOG_COLUMNS = ("case_id", "activity", "ts", "seq", "resource", "line_of_business", "amount", "crp", "note")


def nan_to_null(col: str):
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col)).alias(col)


def read_claim_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw claim events with a declared schema (no inference pass over the files)."""
    return spark.read.schema(CLAIM_EVENTS_SCHEMA).parquet(path)


def null_role(df: DataFrame) -> F.Column:
    return F.col(CASE).isNull() | F.col(ACTIVITY).isNull() | F.col(TS).isNull()


def claim_log(raw: DataFrame) -> DataFrame:
    """Map raw claim events to the log contract; rows with a null role are dropped."""
    return raw.where(~null_role(raw)).select(
        F.col("case_id"),
        F.col("activity"),
        F.col("ts"),
        F.col("event_id").alias(SEQ),
        F.col("resource"),
        F.col("line_of_business"),
        nan_to_null("amount"),
        nan_to_null("crp"),
        F.col("note"),
    )


def load_claim_log(spark: SparkSession, path: str) -> DataFrame:
    """Read and map a claim events table in one lazy plan; filters reach the scan."""
    return claim_log(read_claim_events(spark, path))


def map_event_log(
    df: DataFrame,
    case_id_key: str = "case:concept:name",
    activity_key: str = "concept:name",
    timestamp_key: str = "time:timestamp",
    seq_key: str | None = None,
    resource_key: str | None = None,
) -> DataFrame:
    """Assign the three roles of any flat table; other columns pass through.

    Without a sequence column the tie-breaker is a hash of the whole row, which is
    repeatable but is not file order.
    """
    for key in (case_id_key, activity_key, timestamp_key):
        if key not in df.columns:
            raise ValueError(f"column {key!r} not found; columns are {df.columns}")
    rest = [c for c in df.columns if c not in {case_id_key, activity_key, timestamp_key, seq_key, resource_key}]
    seq = F.col(seq_key).cast("bigint") if seq_key else F.xxhash64(*[F.col(c) for c in df.columns])
    ts = F.col(timestamp_key)
    if dict(df.dtypes)[timestamp_key] == "string":
        ts = F.try_to_timestamp(ts)
    cols = [
        F.col(case_id_key).cast("string").alias(CASE),
        F.col(activity_key).cast("string").alias(ACTIVITY),
        ts.cast("timestamp").alias(TS),
        seq.alias(SEQ),
    ]
    if resource_key:
        cols.append(F.col(resource_key).cast("string").alias("resource"))
    out = df.select(*cols, *[F.col(c) for c in rest])
    return out.where(~null_role(out))


def load_event_log(spark: SparkSession, path: str, fmt: str | None = None, **roles) -> DataFrame:
    """Read a CSV, Parquet or XES event log and assign roles (format from the argument or extension).

    XES names its roles itself, so there ``roles`` are not needed.
    """
    kind = (fmt or path.rstrip("/").removesuffix(".gz").rsplit(".", 1)[-1]).lower()
    if kind == "csv":
        df = spark.read.option("header", True).csv(path)
    elif kind == "parquet":
        df = spark.read.parquet(path)
    elif kind == "xes":
        from tracemill.sources.xes import read_xes

        df = read_xes(spark, path)
        own = {"case_id_key": "case_id", "activity_key": "activity", "timestamp_key": "ts", "seq_key": "position", "resource_key": "resource"}
        roles = own | roles
    else:
        raise ValueError(f"unsupported event log format {kind!r}; use csv, parquet or xes")
    return map_event_log(df, **roles)


#: Columns of the table in which a job keeps its report.
INGEST_REPORT = "rows_in long, rows_out long, dropped_null_role long"


@dataclass(frozen=True)
class IngestReport:
    rows_in: int
    rows_out: int
    dropped_null_role: int
    path: str


def ingest_claim_log(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, IngestReport]:
    """Validate raw claim events, write the log table to ``target`` and report the drops.

    One pass counts input rows and null-role rows; the write is a second pass;
    the returned frame reads the written table back.
    """
    raw = read_claim_events(spark, source)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.sum(F.when(null_role(raw), 1).otherwise(0)).alias("dropped"),
    ).first()
    log = claim_log(raw)
    log.write.mode("errorifexists").parquet(target)
    rows_in = int(counts["rows_in"])
    dropped = int(counts["dropped"] or 0)
    report = IngestReport(rows_in, rows_in - dropped, dropped, target)
    return spark.read.parquet(target), report


CLAIM_LOG_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("activity", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("resource", T.StringType()),
        T.StructField("line_of_business", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("crp", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)


def merge_claim_batches(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Merge the raw claim events that arrived since the last run into a keyed log table.

    The ledger records source files, by path, size and time of change, so a run reads only files that are
    new or changed, and rows that it has seen before add nothing. Returns the table.
    """
    from tracemill.sources.log_table import LogTable

    files = read_claim_events(spark, source).select(
        F.col("_metadata.file_path").alias("path"),
        F.md5(F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")).alias("id"),
    )
    paths = {r.id: r.path for r in files.distinct().collect()}
    table = LogTable(spark, table_path, CLAIM_LOG_TABLE_SCHEMA, SEQ)
    new = table.unmerged(list(paths))
    if new:
        rows = read_claim_events(spark, source).where(F.col("_metadata.file_path").isin([paths[i] for i in new]))
        table.merge(claim_log(rows), *new)
    return table.read()
