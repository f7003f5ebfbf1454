"""Operators over object-centric logs: summaries, flattening, filters, components, graphs.

Filters propagate: dropping events drops objects left without events, and
dropping objects drops events left without objects. Both are semi-joins
through the relations table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.graph import connected_components
from tracemill.functions.log import MICROS_PER_SECOND, one_row, one_row_join
from tracemill.functions.quantiles import aggregate_with_quantiles
from tracemill.functions.sequence import consecutive_pairs, positions
from tracemill.session import Scratch
from tracemill.sources.ocel import OCEL


# ---------------------------------------------------------------- summaries


def describe_ocel(o: OCEL, n_names: int = 20, top_types: int = 10) -> DataFrame:
    """One row: counts, first type and activity names, distinct events of the top types, time range."""
    ev = o.events.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("activity").alias("n_activities"),
        F.slice(F.array_sort(F.collect_set("activity")), 1, n_names).alias("activities"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    ob = o.objects.agg(
        F.countDistinct("object_id").alias("n_objects"),
        F.countDistinct("object_type").alias("n_types"),
        F.slice(F.array_sort(F.collect_set("object_type")), 1, n_names).alias("types"),
    )
    per_type = (
        o.relations.join(o.objects.select("object_id", "object_type"), "object_id")
        .select("object_type", "event_id")
        .distinct()
        .groupBy("object_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_type.orderBy(F.desc("n"), F.asc("object_type")).limit(top_types).agg(
        F.map_from_entries(F.collect_list(F.struct("object_type", "n"))).alias("events_per_type")
    )
    from tracemill.functions.log import one_row

    return one_row(ev, ob, top).select(
        "n_events", "n_objects", "n_types", "n_activities", "types", "activities", "events_per_type", "min_ts", "max_ts"
    )


def _object_events(o: OCEL, object_type: str | None = None) -> DataFrame:
    """Distinct (object, event) pairs with the object's type and the event's activity and time."""
    ob = o.objects.select("object_id", "object_type")
    if object_type is not None:
        ob = ob.where(F.col("object_type") == object_type)
    return (
        o.relations.select("event_id", "object_id")
        .distinct()
        .join(ob, "object_id")
        .join(o.events.select("event_id", "activity", "ts"), "event_id")
    )


def flatten_ocel(o: OCEL, object_type: str, check: bool = False) -> DataFrame:
    """A flat log with one case per object of the type; shared events repeat per object."""
    if check and o.objects.where(F.col("object_type") == object_type).limit(1).count() == 0:
        raise ValueError(f"unknown object type {object_type!r}")
    return _object_events(o, object_type).select(
        F.col("object_id").alias("case_id"), "event_id", "activity", "ts"
    )


def flatten_ocel_all_types(o: OCEL) -> DataFrame:
    """Every object type flattened at once; ``object_type`` says which flattening a row is from."""
    return _object_events(o).select("object_type", F.col("object_id").alias("case_id"), "event_id", "activity", "ts")


# ---------------------------------------------------------------- filters


def propagate(o: OCEL, relations: DataFrame) -> OCEL:
    """The log restricted to the given links: events and objects without a link left are dropped."""
    rel = relations.select(*o.relations.columns)
    events = o.events.join(rel.select("event_id"), "event_id", "left_semi")
    objects = o.objects.join(rel.select("object_id"), "object_id", "left_semi")
    return OCEL(events, objects, rel, whole=o)


def _links_where(o: OCEL, level: str, attribute: str, condition: F.Column) -> DataFrame:
    """The links whose event or object (``level``) meets a condition on one of its attributes."""
    if attribute in o.relations.columns:
        return o.relations.where(condition)
    rows, key = (o.events, "event_id") if level == "event" else (o.objects, "object_id")
    return o.relations.join(rows.where(condition).select(key), key, "left_semi")


def filter_ocel_time_range(o: OCEL, start, end) -> OCEL:
    inside = F.col("ts").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    return propagate(o, _links_where(o, "event", "ts", inside))


def _isin(df: DataFrame, attribute: str, values) -> F.Column:
    if attribute not in df.columns:
        raise ValueError(f"attribute {attribute!r} not found")
    values = list(values or [])
    if not values:
        raise ValueError("values must not be empty")
    dtype = dict(df.dtypes)[attribute]
    return F.coalesce(F.col(attribute).isin(*[F.lit(v).cast(dtype) for v in values]), F.lit(False))


def filter_ocel_attribute(o: OCEL, attribute: str, values, level: str = "event", retain: bool = True) -> OCEL:
    """Keep or drop events (level 'event') or objects (level 'object') whose attribute matches."""
    if level not in ("event", "object"):
        raise ValueError("level must be 'event' or 'object'")
    rows = o.events if level == "event" else o.objects
    return propagate(o, _links_where(o, level, attribute, _isin(rows, attribute, values) == F.lit(retain)))


def filter_ocel_object_types(o: OCEL, types, retain: bool = True) -> OCEL:
    return filter_ocel_attribute(o, "object_type", types, level="object", retain=retain)


# ---------------------------------------------------------------- components


def object_components(o: OCEL) -> DataFrame:
    """(object_id, component_id): objects linked to a common event share a component.

    Each event links its objects to the event's smallest object (a star, so an
    event with k objects gives k - 1 edges rather than k^2), then labels
    propagate until stable.
    """
    rel = o.relations.select("event_id", "object_id")
    hub = rel.groupBy("event_id").agg(F.min("object_id").alias("src"))
    edges = rel.join(hub, "event_id").select("src", F.col("object_id").alias("dst")).distinct()
    comp = connected_components(o.objects.select(F.col("object_id").alias("id")), edges)
    return comp.select(F.col("id").alias("object_id"), F.col("component").alias("component_id"))


def ocel_components(o: OCEL) -> DataFrame:
    """Every object with its component id, the component's object count and event count."""
    comp = object_components(o)
    n_obj = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_objects"))
    ev = o.relations.select("event_id", "object_id").join(comp, "object_id").select("component_id", "event_id").distinct()
    n_ev = ev.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_events"))
    return (
        comp.join(n_obj, "component_id")
        .join(n_ev, "component_id", "left")
        .select("object_id", "component_id", "n_objects", F.coalesce("n_events", F.lit(0)).alias("n_events"))
    )


def filter_ocel_cc(o: OCEL, strategy: str, value, retain: bool = True, components: DataFrame | None = None) -> OCEL:
    """Keep (or drop) whole connected components.

    strategies: 'activity' (an object of the component is linked to an event
    of that activity), 'object' (the component of that object), 'otype' (the
    component holds an object of that type), 'length' (object count in
    ``value = (min, max)``). Several filters of one log can share the ``components`` that
    :func:`object_components` found.
    """
    comp = object_components(o) if components is None else components
    if strategy == "activity":
        touched = _links_where(o, "event", "activity", F.col("activity") == value).select("object_id")
        hit = comp.join(touched, "object_id", "left_semi").select("component_id")
    elif strategy == "object":
        hit = comp.where(F.col("object_id") == value).select("component_id")
    elif strategy == "otype":
        ob = o.objects.where(F.col("object_type") == value).select("object_id")
        hit = comp.join(ob, "object_id", "left_semi").select("component_id")
    elif strategy == "length":
        lo, hi = value
        hit = comp.groupBy("component_id").agg(F.count("*").alias("n")).where(F.col("n").between(lo, hi)).select("component_id")
    else:
        raise ValueError("strategy must be 'activity', 'object', 'otype' or 'length'")
    kept = comp.join(hit.distinct(), "component_id", "left_semi" if retain else "left_anti").select("object_id")
    return propagate(o, o.relations.join(kept, "object_id", "left_semi"))


def filter_impact(o: OCEL, filtered: dict[str, OCEL]) -> DataFrame:
    """Per named filter result: events and objects of the log before it, and those with a link after it."""
    before = one_row(o.events.agg(F.count("*").alias("events_before")), o.objects.agg(F.count("*").alias("objects_before")))
    after = [
        kept.relations.agg(F.countDistinct("event_id").alias("events_after"), F.countDistinct("object_id").alias("objects_after")).withColumn("filter", F.lit(name))
        for name, kept in filtered.items()
    ]
    return one_row_join(reduce(DataFrame.unionByName, after), before).select("filter", "events_before", "objects_before", "events_after", "objects_after")


# ---------------------------------------------------------------- graphs


def object_pairs(o: OCEL) -> DataFrame:
    """Consecutive distinct events of every object (skew-safe for hub objects).

    Columns: object_id, object_type, event_id, activity, ts and next_event_id,
    next_activity, next_ts.
    """
    return event_pairs(_object_events(o))


def event_pairs(oe: DataFrame) -> DataFrame:
    """The pairs of :func:`object_pairs` from the distinct events of each object."""
    p = consecutive_pairs(oe, "object_id", ["ts", "event_id"], ["object_type", "event_id", "activity", "ts"])
    return p.select(
        "object_id", "object_type", "event_id", "activity", "ts", "next_event_id", "next_activity", "next_ts"
    )


def ocel_directly_follows(o: OCEL) -> DataFrame:
    """Per object type and activity edge: distinct event couples, distinct objects and occurrences."""
    p = object_pairs(o).withColumnRenamed("activity", "source").withColumnRenamed("next_activity", "target")
    return p.groupBy("object_type", "source", "target").agg(
        F.countDistinct("event_id", "next_event_id").alias("event_couples"),
        F.countDistinct("object_id").alias("unique_objects"),
        F.count(F.lit(1)).alias("total_objects"),
    )


def strongest_edges(edges: DataFrame, share: float) -> DataFrame:
    """The edges whose event couples exceed a share of those of their object type's strongest edge."""
    most = F.max("event_couples").over(Window.partitionBy("object_type"))
    return edges.withColumn("share", F.col("event_couples") / most).where(F.col("share") > share)


def ocdfg_performance(o: OCEL) -> DataFrame:
    """Per object type and activity edge: distinct event couples and mean and median waiting time."""
    p = object_pairs(o)
    couples = p.select(
        "object_type",
        F.col("activity").alias("source"),
        F.col("next_activity").alias("target"),
        "event_id",
        "next_event_id",
        (F.unix_micros("next_ts") - F.unix_micros("ts")).alias("gap_us"),
    ).distinct()
    return aggregate_with_quantiles(
        couples,
        ["object_type", "source", "target"],
        "gap_us",
        {"median_s": 0.5},
        F.count(F.lit(1)).alias("event_couples"),
        (F.avg("gap_us") / MICROS_PER_SECOND).alias("mean_s"),
        unit=MICROS_PER_SECOND,
    )


def synchronization_delays(o: OCEL) -> DataFrame:
    """Where events wait for several objects to come together, and which object types come last.

    An object arrives at an event when its previous event happens. For each activity and object type, over the
    events with two or more arrivals: how far the type's arrivals lie apart, how long after the first object of all
    its last one comes, and how often no other type comes later. Arrivals are summed up per event and type first,
    so an event with very many objects is a few rows.
    """
    arrivals = object_pairs(o).groupBy(F.col("next_event_id").alias("event_id"), F.col("next_activity").alias("activity"), "object_type").agg(
        F.count("*").alias("n"), F.min(F.unix_micros("ts")).alias("earliest"), F.max(F.unix_micros("ts")).alias("latest")
    )
    event = Window.partitionBy("event_id")
    met = arrivals.select(
        "*", F.sum("n").over(event).alias("arrived"), F.min("earliest").over(event).alias("start"), F.max("latest").over(event).alias("end")
    ).where(F.col("arrived") >= 2)
    return met.groupBy("activity", "object_type").agg(
        F.count("*").alias("n_events"),
        (F.avg(F.col("latest") - F.col("earliest")) / MICROS_PER_SECOND).alias("mean_spread_s"),
        (F.avg(F.col("latest") - F.col("start")) / MICROS_PER_SECOND).alias("mean_delay_s"),
        F.count_if(F.col("latest") == F.col("end")).alias("n_last"),
    )


def object_features(o: OCEL, object_type: str) -> DataFrame:
    """One row per object of the type that has events: how many events, activities and related objects, and its lifetime."""
    others = o.relations.where(F.col("object_id").isNotNull()).select("event_id", F.col("object_id").alias("other")).distinct()
    # an event also brings its object together with itself: those rows, left without another, tell its own events
    itself = F.col("other") == F.col("object_id")
    met = (
        _object_events(o, object_type)
        .join(others, "event_id")
        .select("object_id", F.when(~itself, F.col("other")).alias("other"), *[F.when(itself, F.col(c)).alias(c) for c in ("activity", "ts")])
        .groupBy("object_id", "other", "activity")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    return met.groupBy("object_id").agg(
        F.sum(F.when(F.col("other").isNull(), F.col("n"))).cast("double").alias("n_events"),
        F.count("activity").cast("double").alias("n_activities"),
        ((F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / 1e6).alias("lifetime_s"),
        F.count("other").cast("double").alias("n_related"),
    )


def object_type_profile(o: OCEL, object_type: str) -> DataFrame:
    """Distribution over the type's objects of events, activities, lifetime and related objects."""
    # finding quantiles takes several passes: they read one stored row per object instead of joining the log again
    feats = Scratch(o.relations.sparkSession, "object-profile").store(object_features(o, object_type))
    long = feats.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in ("n_events", "n_activities", "lifetime_s", "n_related")])
        ).alias("f")
    ).select("f.feature", "f.v")
    stats = aggregate_with_quantiles(
        long,
        ["feature"],
        "v",
        {"p50": 0.5, "p90": 0.9},
        F.count(F.lit(1)).alias("n_objects"),
        F.avg("v").alias("mean"),
        F.max("v").alias("max"),
    )
    return stats.select("feature", "n_objects", "mean", "p50", "p90", "max")


def flattening_summary(o: OCEL) -> DataFrame:
    """Per object type: objects with events, events, distinct variants, mean and max case length.

    A variant is identified by a fingerprint of its (position, activity) pairs:
    two independent 64-bit hash sums plus the length, computed from exact
    positions without gathering any object's events into one array.
    """
    oe = _object_events(o).select("object_type", "object_id", "event_id", "activity", "ts")
    pos = positions(oe, "object_id", ["ts", "event_id"], "pos")
    h1 = F.xxhash64(F.col("pos"), F.col("activity")).cast("decimal(38,0)")
    h2 = F.hash(F.col("activity"), F.col("pos"), F.lit("salt")).cast("decimal(38,0)")
    per = pos.groupBy("object_type", "object_id").agg(
        F.count(F.lit(1)).alias("len"), F.sum(h1).alias("f1"), F.sum(h2).alias("f2")
    )
    return per.groupBy("object_type").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.sum("len").alias("n_events"),
        F.countDistinct("len", "f1", "f2").alias("n_variants"),
        F.avg("len").alias("avg_len"),
        F.max("len").alias("max_len"),
    )


def shared_activities(o: OCEL) -> DataFrame:
    """Activities whose events touch objects of at least two types."""
    links = o.links()
    per = links.groupBy("activity").agg(
        F.countDistinct("object_type").alias("n_types"),
        F.array_sort(F.collect_set("object_type")).alias("types"),
        F.countDistinct("event_id").alias("n_events"),
    )
    return per.where(F.col("n_types") >= 2)


__all__ = [

    "describe_ocel",
    "flatten_ocel",
    "flatten_ocel_all_types",
    "propagate",
    "filter_ocel_time_range",
    "filter_ocel_attribute",
    "filter_ocel_object_types",
    "object_components",
    "ocel_components",
    "filter_ocel_cc",
    "object_pairs",
    "ocel_directly_follows",
    "ocdfg_performance",
    "object_features",
    "object_type_profile",
    "flattening_summary",
    "shared_activities",
]
