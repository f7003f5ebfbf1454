"""Event and case filters over a log. Each returns a new lazy log.

Case-level filters aggregate one row per case (a partial, skew-safe
aggregation), select the qualifying case ids and semi-join them back, so one
shuffle of the events suffices and AQE may broadcast the case side at run time
when it is small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.functions.log import CASE, FILTER_OUTPUT, TS, case_spans, cases, variants

TIME_MODES = (
    "events",
    "traces_contained",
    "traces_intersecting",
    "traces_starting_in",
    "traces_starting_in_exclude",
    "traces_completing_in",
    "traces_completing_in_exclude",
)


def as_filter_output(log: DataFrame) -> DataFrame:
    return log.select(*[c for c in FILTER_OUTPUT if c in log.columns])


def _bounds(start, end):
    if start is None or end is None:
        raise ValueError("start and end are required")
    s, e = F.lit(start).cast(T.TimestampType()), F.lit(end).cast(T.TimestampType())
    if isinstance(start, datetime) and isinstance(end, datetime) and start > end:
        raise ValueError("start must not be after end")
    return s, e


def _keep_cases(log: DataFrame, case_ids: DataFrame, retain: bool = True) -> DataFrame:
    return log.join(case_ids.select(CASE), CASE, "left_semi" if retain else "left_anti")


def filter_time_range(log: DataFrame, start, end, mode: str = "events") -> DataFrame:
    """Keep events (mode 'events') or whole cases by how they relate to [start, end].

    Both ends are inclusive. 'traces_intersecting' keeps cases with at least one
    event inside the window.
    """
    if mode not in TIME_MODES:
        raise ValueError(f"mode must be one of {TIME_MODES}")
    s, e = _bounds(start, end)
    inside = F.col(TS).between(s, e)
    if mode == "events":
        return log.where(inside)
    if mode == "traces_intersecting":
        return _keep_cases(log, log.where(inside).select(CASE).distinct())
    spans = case_spans(log)
    if mode == "traces_contained":
        ok = F.col("start_ts").between(s, e) & F.col("end_ts").between(s, e)
    elif mode.startswith("traces_starting_in"):
        ok = F.col("start_ts").between(s, e)
    else:
        ok = F.col("end_ts").between(s, e)
    return _keep_cases(log, spans.where(ok), retain=not mode.endswith("_exclude"))


def _hit(log: DataFrame, attribute: str, values) -> F.Column:
    if attribute not in log.columns:
        raise ValueError(f"attribute {attribute!r} not in log")
    values = list(values or [])
    if not values:
        raise ValueError("values must not be empty")
    dtype = dict(log.dtypes)[attribute]
    lits = [F.lit(v).cast(dtype) for v in values]
    return F.coalesce(F.col(attribute).isin(*lits), F.lit(False))


def filter_attribute_values(log: DataFrame, attribute: str, values, retain: bool = True, level: str = "event") -> DataFrame:
    """Keep or drop events (level 'event') or whole cases (level 'case') matching the values.

    A null value never matches, so ``retain=False`` keeps events with a null.
    """
    hit = _hit(log, attribute, values)
    if level == "event":
        return log.where(hit == F.lit(retain))
    if level == "case":
        return _keep_cases(log, log.where(hit).select(CASE).distinct(), retain)
    raise ValueError("level must be 'event' or 'case'")


def filter_case_size(log: DataFrame, min_size: int, max_size: int) -> DataFrame:
    """Keep cases whose event count lies in [min_size, max_size]."""
    if min_size < 0 or max_size < min_size:
        raise ValueError("need 0 <= min_size <= max_size")
    return _keep_cases(log, case_spans(log).where(F.col("n_events").between(min_size, max_size)))


def filter_case_performance(log: DataFrame, min_seconds: float, max_seconds: float) -> DataFrame:
    """Keep cases whose last-minus-first timestamp lies in [min_seconds, max_seconds]."""
    if min_seconds < 0 or max_seconds < min_seconds:
        raise ValueError("need 0 <= min_seconds <= max_seconds")
    lo, hi = int(round(min_seconds * 1e6)), int(round(max_seconds * 1e6))
    return _keep_cases(log, case_spans(log).where(F.col("duration_us").between(lo, hi)))


def filter_variants(log: DataFrame, top_k: int | None = None, variants_list=None, retain: bool = True) -> DataFrame:
    """Keep (or drop) the cases of the top-k variants, or of an explicit list of variants."""
    if (top_k is None) == (variants_list is None):
        raise ValueError("give exactly one of top_k and variants_list")
    c = cases(log).select(CASE, "variant")
    if top_k is not None:
        if top_k < 1:
            raise ValueError("top_k must be at least 1")
        chosen = variants(log).orderBy(F.desc("n_cases"), F.asc("variant")).limit(top_k).select("variant")
    else:
        spark = log.sparkSession
        schema = T.StructType([T.StructField("variant", T.ArrayType(T.StringType()))])
        chosen = spark.createDataFrame([(list(v),) for v in variants_list], schema)
    # ``chosen`` is bounded by top_k or the literal list, so broadcasting it is safe.
    case_ids = c.join(F.broadcast(chosen), "variant", "left_semi")
    return _keep_cases(log, case_ids, retain)


def filter_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cases and events before and after a filter, as one row."""
    b = before.agg(F.countDistinct(CASE).alias("cases_before"), F.count(F.lit(1)).alias("events_before"))
    a = after.agg(F.countDistinct(CASE).alias("cases_after"), F.count(F.lit(1)).alias("events_after"))
    from tracemill.functions.log import one_row

    return one_row(b, a).select("cases_before", "events_before", "cases_after", "events_after")
