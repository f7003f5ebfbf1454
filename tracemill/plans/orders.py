"""Jobs over the object-centric order log (``oc_events``, ``oc_objects``, ``oc_relations``).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. Jobs that
return a filtered log return its links with event and object details.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tracemill.operators import ocel as ops
from tracemill.operators import ocpn
from tracemill.session import prepare, scratch_dir
from tracemill.sources.ocel import OCEL, clean_stored_ocel, ingest_ocel, load_order_ocel, read_raw_ocel

WINDOW_START = datetime(2025, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
WINDOW_END = datetime(2025, 3, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)

# The order whose component the component filter keeps.
CHOSEN_ORDER = "ord-000-0000005"


def orders(spark: SparkSession, data_dir: str) -> OCEL:
    """The order log of a data folder, cleaned and linked: events, objects and relations."""
    prepare(spark)
    return load_order_ocel(spark, data_dir)


def stored_orders(spark: SparkSession, data_dir: str) -> OCEL:
    """The same log with its links stored in a new folder, for jobs that go through them repeatedly."""
    prepare(spark)
    return clean_stored_ocel(read_raw_ocel(spark, data_dir))


def ingest_order_ocel(spark, data_dir) -> DataFrame:
    """Write the cleaned order log as tables and return every valid link with its event and object.

    Events, objects, links and quarantined links lie in a new folder under the session's shared checkpoint
    folder, with the counts before and after cleaning beside them.
    """
    prepare(spark)
    base = scratch_dir(spark, "order-log")
    stored, report = ingest_ocel(spark, data_dir, base)
    rows = [(when, c["events"], c["objects"], c["links"]) for when, c in report.items() if when != "quarantined_links"]
    spark.createDataFrame(rows, "stage string, events long, objects long, links long").write.parquet(f"{base}/report")
    return stored.links()


def describe_ocel(spark, data_dir):
    """One-row overview of the order log: counts, names, events per type, time range."""
    return ops.describe_ocel(orders(spark, data_dir))


def flatten_ocel(spark, data_dir):
    """A flat event log with one case per order object."""
    return ops.flatten_ocel(orders(spark, data_dir), "order")


def flatten_ocel_all_types(spark, data_dir):
    """Every object type flattened at once, one case per object."""
    return ops.flatten_ocel_all_types(orders(spark, data_dir))


def filter_ocel_time_range(spark, data_dir):
    """The order log restricted to events in the first quarter of 2025."""
    return ops.filter_ocel_time_range(orders(spark, data_dir), WINDOW_START, WINDOW_END).links()


def filter_ocel_event_attribute(spark, data_dir):
    """The order log without its pick-item events."""
    return ops.filter_ocel_attribute(orders(spark, data_dir), "activity", ["pick item"], level="event", retain=False).links()


def filter_ocel_object_attribute(spark, data_dir):
    """Only redelivered objects, with their events."""
    return ops.filter_ocel_attribute(orders(spark, data_dir), "status", ["redelivered"], level="object", retain=True).links()


def filter_ocel_object_types(spark, data_dir):
    """The order log without carrier objects."""
    return ops.filter_ocel_object_types(orders(spark, data_dir), ["carrier"], retain=False).links()


def ocel_components(spark, data_dir):
    """Every object labelled with its connected component, with component sizes."""
    return ops.ocel_components(orders(spark, data_dir))


def filter_ocel_cc_activity(spark, data_dir):
    """The components that contain a failed delivery."""
    return ops.filter_ocel_cc(stored_orders(spark, data_dir), "activity", "failed delivery").links()


def filter_ocel_cc_object(spark, data_dir):
    """The component of one chosen order."""
    return ops.filter_ocel_cc(stored_orders(spark, data_dir), "object", CHOSEN_ORDER).links()


def filter_ocel_cc_otype(spark, data_dir):
    """The components without any carrier object."""
    return ops.filter_ocel_cc(stored_orders(spark, data_dir), "otype", "carrier", retain=False).links()


def filter_ocel_cc_length(spark, data_dir):
    """The components having between 2 and 50 objects."""
    return ops.filter_ocel_cc(stored_orders(spark, data_dir), "length", (2, 50)).links()


def ocel_filter_impact(spark, data_dir):
    """How many events and objects each filter of this module leaves of the order log."""
    o = stored_orders(spark, data_dir)
    components = ops.object_components(o)
    return ops.filter_impact(
        o,
        {
            "filter_ocel_time_range": ops.filter_ocel_time_range(o, WINDOW_START, WINDOW_END),
            "filter_ocel_event_attribute": ops.filter_ocel_attribute(o, "activity", ["pick item"], level="event", retain=False),
            "filter_ocel_object_attribute": ops.filter_ocel_attribute(o, "status", ["redelivered"], level="object", retain=True),
            "filter_ocel_object_types": ops.filter_ocel_object_types(o, ["carrier"], retain=False),
            "filter_ocel_cc_activity": ops.filter_ocel_cc(o, "activity", "failed delivery", components=components),
            "filter_ocel_cc_object": ops.filter_ocel_cc(o, "object", CHOSEN_ORDER, components=components),
            "filter_ocel_cc_otype": ops.filter_ocel_cc(o, "otype", "carrier", retain=False, components=components),
            "filter_ocel_cc_length": ops.filter_ocel_cc(o, "length", (2, 50), components=components),
        },
    )


def ocel_directly_follows(spark, data_dir):
    """Per object type, activity edges counted by event couple, by object and in total."""
    return ops.ocel_directly_follows(orders(spark, data_dir))


def ocdfg_frequency_filter(spark, data_dir):
    """Per object type, the activity edges above a fifth of the type's strongest edge."""
    return ops.strongest_edges(ops.ocel_directly_follows(orders(spark, data_dir)), 0.2)


def ocdfg_performance(spark, data_dir):
    """Per object type, each edge with its event couples and waiting time."""
    return ops.ocdfg_performance(orders(spark, data_dir))


def synchronization_delays(spark, data_dir):
    """Which object type each step of the order log waits for when several objects must come together."""
    return ops.synchronization_delays(orders(spark, data_dir))


def object_type_profile(spark, data_dir):
    """Profile of order objects: events, activities, lifetimes and related objects."""
    return ops.object_type_profile(orders(spark, data_dir), "order")


def ocel_flattening_summary(spark, data_dir):
    """Per object type: objects with events, distinct sequences and trace lengths."""
    return ops.flattening_summary(orders(spark, data_dir))


def ocel_shared_activities(spark, data_dir):
    """Activities whose events touch objects of more than one type."""
    return ops.shared_activities(orders(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

# The cleaned order log in SQL: events with a time, objects once, distinct surviving links.
ORDER_LOG_SQL = """
ev AS (SELECT event_id, activity, (ts AT TIME ZONE 'UTC') AS ts FROM oc_events WHERE ts IS NOT NULL),
ob AS (SELECT DISTINCT object_id, object_type, status FROM oc_objects),
rel AS (SELECT DISTINCT event_id, object_id, qualifier FROM oc_relations
        WHERE event_id IN (SELECT event_id FROM ev) AND object_id IN (SELECT object_id FROM ob)),
links AS (SELECT rel.event_id, rel.object_id, rel.qualifier, ev.activity, ev.ts, ob.object_type
          FROM rel JOIN ev USING (event_id) JOIN ob USING (object_id)),
oe AS (SELECT DISTINCT object_id, object_type, event_id, activity, ts FROM links),
op AS (SELECT * FROM (SELECT object_id, object_type, event_id, activity, ts,
                             lead(event_id) OVER w AS next_event_id, lead(activity) OVER w AS next_activity,
                             lead(ts) OVER w AS next_ts
                      FROM oe WINDOW w AS (PARTITION BY object_id ORDER BY ts, event_id))
       WHERE next_event_id IS NOT NULL)
"""

LINKS_SQL = "SELECT event_id, object_id, qualifier, activity, ts, object_type FROM links"

INGEST_ORDER_OCEL_SQL = f"WITH {ORDER_LOG_SQL} {LINKS_SQL}"

DESCRIBE_OCEL_SQL = f"""WITH {ORDER_LOG_SQL},
pt AS (SELECT object_type, count(DISTINCT event_id) AS n FROM links GROUP BY 1 ORDER BY n DESC, object_type LIMIT 10)
SELECT (SELECT count(*) FROM ev) AS n_events, (SELECT count(DISTINCT object_id) FROM ob) AS n_objects,
       (SELECT count(DISTINCT object_type) FROM ob) AS n_types, (SELECT count(DISTINCT activity) FROM ev) AS n_activities,
       (SELECT list_slice(list_sort(list(DISTINCT object_type)), 1, 20) FROM ob) AS types,
       (SELECT list_slice(list_sort(list(DISTINCT activity)), 1, 20) FROM ev) AS activities,
       (SELECT map_from_entries(list(struct_pack(k := object_type, v := n))) FROM pt) AS events_per_type,
       (SELECT min(ts) FROM ev) AS min_ts, (SELECT max(ts) FROM ev) AS max_ts"""

FLATTEN_OCEL_SQL = f"""WITH {ORDER_LOG_SQL}
SELECT object_id AS case_id, event_id, activity, ts FROM oe WHERE object_type = 'order'"""

FLATTEN_OCEL_ALL_TYPES_SQL = f"""WITH {ORDER_LOG_SQL}
SELECT object_type, object_id AS case_id, event_id, activity, ts FROM oe"""

FILTER_OCEL_TIME_RANGE_SQL = f"""WITH {ORDER_LOG_SQL}
{LINKS_SQL} WHERE ts BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 23:59:59.999999'"""

FILTER_OCEL_EVENT_ATTRIBUTE_SQL = f"""WITH {ORDER_LOG_SQL}
{LINKS_SQL} WHERE activity <> 'pick item'"""

FILTER_OCEL_OBJECT_ATTRIBUTE_SQL = f"""WITH {ORDER_LOG_SQL}
{LINKS_SQL} WHERE object_id IN (SELECT object_id FROM ob WHERE status = 'redelivered')"""

FILTER_OCEL_OBJECT_TYPES_SQL = f"""WITH {ORDER_LOG_SQL}
{LINKS_SQL} WHERE object_type <> 'carrier'"""

OCEL_DIRECTLY_FOLLOWS_SQL = f"""WITH {ORDER_LOG_SQL}
SELECT object_type, activity AS source, next_activity AS target,
       count(DISTINCT (event_id, next_event_id)) AS event_couples, count(DISTINCT object_id) AS unique_objects,
       count(*) AS total_objects
FROM op GROUP BY 1, 2, 3"""

OCDFG_PERFORMANCE_SQL = f"""WITH {ORDER_LOG_SQL},
c AS (SELECT DISTINCT object_type, activity AS source, next_activity AS target, event_id, next_event_id,
             epoch_us(next_ts) - epoch_us(ts) AS gap_us FROM op)
SELECT object_type, source, target, count(*) AS event_couples, avg(gap_us) / 1e6 AS mean_s,
       quantile_cont(gap_us, 0.5) / 1e6 AS median_s
FROM c GROUP BY 1, 2, 3"""

OBJECT_TYPE_PROFILE_SQL = f"""WITH {ORDER_LOG_SQL},
mine AS (SELECT * FROM oe WHERE object_type = 'order'),
per AS (SELECT object_id, CAST(count(*) AS DOUBLE) AS n_events, CAST(count(DISTINCT activity) AS DOUBLE) AS n_activities,
               (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS lifetime_s FROM mine GROUP BY 1),
rl AS (SELECT m.object_id, CAST(count(DISTINCT r.object_id) AS DOUBLE) AS n_related
       FROM (SELECT DISTINCT object_id, event_id FROM mine) m JOIN (SELECT DISTINCT event_id, object_id FROM rel) r
       ON m.event_id = r.event_id AND r.object_id <> m.object_id GROUP BY 1),
f AS (SELECT per.*, coalesce(rl.n_related, 0.0) AS n_related FROM per LEFT JOIN rl USING (object_id)),
l AS (SELECT 'n_events' AS feature, n_events AS v FROM f UNION ALL SELECT 'n_activities', n_activities FROM f
      UNION ALL SELECT 'lifetime_s', lifetime_s FROM f UNION ALL SELECT 'n_related', n_related FROM f)
SELECT feature, count(*) AS n_objects, avg(v) AS mean, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90,
       max(v) AS max
FROM l GROUP BY feature"""

OCEL_FLATTENING_SUMMARY_SQL = f"""WITH {ORDER_LOG_SQL},
c AS (SELECT object_type, object_id, count(*) AS len, list(activity ORDER BY ts, event_id) AS variant FROM oe GROUP BY 1, 2)
SELECT object_type, count(*) AS n_cases, sum(len) AS n_events, count(DISTINCT variant) AS n_variants,
       avg(len) AS avg_len, max(len) AS max_len
FROM c GROUP BY object_type"""

OCEL_SHARED_ACTIVITIES_SQL = f"""WITH {ORDER_LOG_SQL}
SELECT activity, count(DISTINCT object_type) AS n_types, list_sort(list(DISTINCT object_type)) AS types,
       count(DISTINCT event_id) AS n_events
FROM links GROUP BY activity HAVING count(DISTINCT object_type) >= 2"""


def oc_petri_net(spark, data_dir):
    """One inductive Petri net per object type of the order log (noise 0), with variable arcs."""
    return ocpn.discover_oc_petri_net(orders(spark, data_dir))


def oc_petri_net_from_dfg(spark, data_dir):
    """One Petri net per object type of the order log, mined from its directly-follows graph alone."""
    return ocpn.discover_oc_petri_net_from_dfg(orders(spark, data_dir))

OCDFG_FREQUENCY_FILTER_SQL = f"""WITH edges AS ({OCEL_DIRECTLY_FOLLOWS_SQL}),
shares AS (SELECT *, event_couples / max(event_couples) OVER (PARTITION BY object_type) AS share FROM edges)
SELECT * FROM shares WHERE share > 0.2"""

SYNCHRONIZATION_DELAYS_SQL = f"""WITH {ORDER_LOG_SQL},
a AS (SELECT next_event_id AS e, next_activity AS activity, object_type, epoch_us(ts) AS t FROM op),
m AS (SELECT e, min(t) AS lo, max(t) AS hi FROM a GROUP BY e HAVING count(*) >= 2),
p AS (SELECT e, activity, object_type, min(t) AS first, max(t) AS last FROM a GROUP BY ALL)
SELECT activity, object_type, count(*) AS n_events, avg(last - first) / 1e6 AS mean_spread_s,
       avg(last - lo) / 1e6 AS mean_delay_s, count(*) FILTER (last = hi) AS n_last
FROM p JOIN m USING (e) GROUP BY 1, 2"""
