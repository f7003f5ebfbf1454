"""The event-log contract and the building blocks every operator shares.

A log is a DataFrame with one row per event and the columns

    case_id string, activity string, ts timestamp, seq bigint [, resource string, ...]

Spark has no row order, so the events of a case are ordered by ``(ts, seq)``;
``seq`` breaks ties between events recorded at the same instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CASE = "case_id"
ACTIVITY = "activity"
TS = "ts"
SEQ = "seq"
RESOURCE = "resource"

ROLE_COLUMNS = (CASE, ACTIVITY, TS)
FILTER_OUTPUT = (CASE, ACTIVITY, TS, SEQ, RESOURCE)

MICROS_PER_SECOND = 1_000_000.0


def event_order(case_col: str = CASE) -> WindowSpec:
    """The window that orders a case's events: partition by case, order by (ts, seq)."""
    return Window.partitionBy(case_col).orderBy(TS, SEQ)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in seconds (microsecond precision)."""
    return (F.unix_micros(F.col(later) if isinstance(later, str) else later)
            - F.unix_micros(F.col(earlier) if isinstance(earlier, str) else earlier)) / MICROS_PER_SECOND


def require_columns(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"log lacks columns {missing}; has {df.columns}")


def ordered_activities(events: Column | None = None) -> Column:
    """Aggregate expression: the case's activity sequence in (ts, seq) order."""
    packed = F.collect_list(F.struct(F.col(TS), F.col(SEQ), F.col(ACTIVITY)))
    return F.transform(F.array_sort(packed), lambda e: e[ACTIVITY])


def cases(log: DataFrame) -> DataFrame:
    """One row per case: n_events, start_ts, end_ts, duration_us, duration_s and variant.

    A partial aggregation on ``case_id``; the variant array is the only per-case
    buffer and holds one case's labels.
    """
    require_columns(log, CASE, ACTIVITY, TS, SEQ)
    return (
        log.groupBy(CASE)
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min(TS).alias("start_ts"),
            F.max(TS).alias("end_ts"),
            ordered_activities().alias("variant"),
        )
        .withColumn("duration_us", F.unix_micros("end_ts") - F.unix_micros("start_ts"))
        .withColumn("duration_s", F.col("duration_us") / MICROS_PER_SECOND)
    )


def case_spans(log: DataFrame) -> DataFrame:
    """Like :func:`cases` without the variant: a cheap, fully partial aggregation."""
    return (
        log.groupBy(CASE)
        .agg(F.count(F.lit(1)).alias("n_events"), F.min(TS).alias("start_ts"), F.max(TS).alias("end_ts"))
        .withColumn("duration_us", F.unix_micros("end_ts") - F.unix_micros("start_ts"))
        .withColumn("duration_s", F.col("duration_us") / MICROS_PER_SECOND)
    )


def variants(log: DataFrame) -> DataFrame:
    """One row per distinct activity sequence with the number of cases following it."""
    return cases(log).groupBy("variant").agg(F.count(F.lit(1)).alias("n_cases"))


def top_variants(log: DataFrame, k: int) -> DataFrame:
    """The k most frequent variants, ties broken by the variant array ascending, with rank."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = variants(log).orderBy(F.desc("n_cases"), F.asc("variant")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_cases"), F.asc("variant"))))


#: Events of a case this long apart may be ordered by different tasks: 30 days in microseconds.
SPAN = 30 * 24 * 3600 * 1_000_000


def _slot() -> Column:
    """A part of a case: its events within one span of time. One struct, so that rows are always dealt by both."""
    return F.struct(F.col(CASE), F.floor(F.unix_micros(F.col(TS)) / SPAN).alias("span"))


def following(log: DataFrame, columns: list[str], steps: int) -> DataFrame:
    """The log with, for k = 1..steps, the k-th next event's ``columns`` as ``<column>_<k>`` (null past the end).

    Events are ordered within parts of a case, one for each span of time, so a case that holds a large share of
    the log spreads over many tasks. Only the first and last events of the parts meet in a second window, which
    finds what follows a part's last events.
    """

    def ahead(order: WindowSpec) -> list[Column]:
        return [F.lead(c, k).over(order).alias(f"{c}_{k}") for k in range(1, steps + 1) for c in columns]

    part = Window.partitionBy("_slot").orderBy(TS, SEQ)
    rows = log.withColumn("_slot", _slot()).select(
        *log.columns, *ahead(part), F.row_number().over(part).alias("_from"), F.lead(F.lit(True), steps).over(part).isNotNull().alias("_inside")
    )
    inside = rows.where("_inside").drop("_from", "_inside")
    seams = rows.where(~F.col("_inside") | (F.col("_from") <= steps)).select(*log.columns, "_inside", *ahead(event_order()))
    return inside.unionByName(seams.where(~F.col("_inside")).drop("_inside"))


def directly_follows(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each pair of consecutive events of a case.

    Columns: case_id, source, target, source_ts, target_ts, gap_s, and for every
    name in ``extra`` the earlier event's value as ``source_<name>`` and the later
    one's as ``target_<name>``.
    """
    columns = list(dict.fromkeys([ACTIVITY, TS, *extra]))
    pairs = following(log.select(*dict.fromkeys([CASE, SEQ, *columns])), columns, 1).where(F.col(f"{ACTIVITY}_1").isNotNull())
    return pairs.select(
        CASE,
        F.col(ACTIVITY).alias("source"),
        F.col(f"{ACTIVITY}_1").alias("target"),
        F.col(TS).alias("source_ts"),
        F.col(f"{TS}_1").alias("target_ts"),
        *[F.col(c).alias(n) for name in extra for c, n in ((name, f"source_{name}"), (f"{name}_1", f"target_{name}"))],
        seconds_between(f"{TS}_1", TS).alias("gap_s"),
    )


def with_position(log: DataFrame, name: str = "position") -> DataFrame:
    """Number each case's events 1, 2, ... in (ts, seq) order: within a part of the case, then behind earlier parts."""
    rows = log.withColumn("_slot", _slot())
    sizes = rows.groupBy("_slot").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(f"_slot.{CASE}").orderBy("_slot.span").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_slot", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_slot").orderBy(TS, SEQ))
    return rows.withColumn("_place", place).join(before, "_slot").select(*log.columns, (F.col("_before") + F.col("_place")).alias(name))


def one_row(*frames: DataFrame) -> DataFrame:
    """Put side by side several one-row aggregates (each holds exactly one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def one_row_join(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df`` (broadcast join)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(summary.withColumn("_one", F.lit(1))), "_one").drop("_one")
