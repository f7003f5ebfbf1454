"""Where cases wait: the backlog at the end of each day, and what sets slow cases apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.log import ACTIVITY, CASE, MICROS_PER_SECOND, case_spans, directly_follows, one_row_join

DAY = 24 * 3600 * 1_000_000


def _total(micros: Column) -> Column:
    """An exact sum of microseconds, which for a large log does not fit a long."""
    return F.sum(micros.cast("decimal(28,0)"))


def daily_backlog(log: DataFrame) -> DataFrame:
    """How many cases wait after which activity when a (UTC) day ends, and for how long they have waited.

    Columns: day, activity, n_waiting, mean_wait_s, max_wait_s. A case waits between two of its events; after its
    last event it is done. Waits that begin and end on the same days are summed before they are spread over their
    days, so the number of spread rows depends on the calendar, not on the number of cases.
    """
    first, last = F.unix_date(F.to_date("source_ts")), F.unix_date(F.to_date("target_ts")) - 1
    waits = directly_follows(log).select(
        F.col("source").alias(ACTIVITY), first.alias("first"), last.alias("last"),
        ((first.cast("long") + 1) * DAY - F.unix_micros("source_ts")).alias("wait"),  # when the first day ends
    )
    spans = waits.where(F.col("first") <= F.col("last")).groupBy(ACTIVITY, "first", "last").agg(
        F.count("*").alias("n"), _total(F.col("wait")).alias("total"), F.max("wait").alias("longest")
    )
    days = spans.withColumn("day", F.explode(F.sequence("first", "last")))
    later = (F.col("day") - F.col("first")).cast("long") * DAY
    n_waiting = F.sum("n")
    return days.groupBy(F.date_from_unix_date("day").alias("day"), ACTIVITY).agg(
        n_waiting.alias("n_waiting"),
        ((F.sum("total") + _total(F.col("n") * later)).cast("double") / n_waiting / MICROS_PER_SECOND).alias("mean_wait_s"),
        (F.max(F.col("longest") + later) / MICROS_PER_SECOND).alias("max_wait_s"),
    )


def slow_case_profile(log: DataFrame, slow_seconds: int, attributes: list[str]) -> DataFrame:
    """Compare the cases that take ``slow_seconds`` or longer with the rest.

    One row for each activity, value of an attribute and directly-follows edge (``kind`` 'activity', the attribute's
    name or 'edge'), with the number and share of slow and other cases that have it. For edges the time shares say
    how much of all slow (other) cases' time passes there.
    """
    spans = case_spans(log).select(CASE, "duration_us", (F.col("duration_us") >= slow_seconds * 1_000_000).alias("slow"))
    slow, rest = F.col("slow"), ~F.col("slow")
    counts = [F.count_if(slow).alias("n_slow"), F.count_if(rest).alias("n_rest")]

    def times(micros: str) -> list[Column]:
        return [_total(F.when(group, F.col(micros))).cast("double").alias(name) for group, name in ((slow, "slow_us"), (rest, "rest_us"))]

    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("item")) for c in (ACTIVITY, *attributes)]))
    having = log.select(CASE, values.alias("v")).select(CASE, "v.*").where(F.col("item").isNotNull()).distinct()
    nothing = F.lit(None)
    by_value = having.join(spans, CASE).groupBy("kind", "item").agg(*counts).select(
        "kind", "item", nothing.cast("string").alias("target"), "n_slow", "n_rest", *[nothing.cast("double").alias(c) for c in ("slow_us", "rest_us")]
    )
    gap = F.unix_micros("target_ts") - F.unix_micros("source_ts")
    edges = directly_follows(log).groupBy(CASE, "source", "target").agg(F.sum(gap).alias("gap_us"))
    by_edge = edges.join(spans, CASE).groupBy("source", "target").agg(*counts, *times("gap_us")).select(
        F.lit("edge").alias("kind"), F.col("source").alias("item"), "target", "n_slow", "n_rest", "slow_us", "rest_us"
    )
    whole = spans.agg(F.count_if(slow).alias("all_slow"), F.count_if(rest).alias("all_rest"), *[t.alias(f"all_{n}_us") for t, n in zip(times("duration_us"), ("slow", "rest"), strict=True)])
    # an edge that only the other group has takes none of a group's time
    spent = {g: F.when(F.col("kind") == "edge", F.coalesce(f"{g}_us", F.lit(0.0))) for g in ("slow", "rest")}
    return one_row_join(by_value.unionByName(by_edge), whole).select(
        "kind", "item", "target", "n_slow", "n_rest",
        *[F.try_divide(f"n_{g}", f"all_{g}").alias(f"{g}_share") for g in ("slow", "rest")],
        *[F.try_divide(spent[g], F.col(f"all_{g}_us")).alias(f"{g}_time_share") for g in ("slow", "rest")],
    )
