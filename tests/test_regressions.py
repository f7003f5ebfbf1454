"""Cases at the edges: long chains, many optional branches, batches that grow, repeated keys, large counts."""

import gzip
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tracemill.functions.graph import connected_components
from tracemill.operators import ocel as ops
from tracemill.operators import org
from tracemill.sources.claims import load_event_log, merge_claim_batches
from tracemill.sources.ocel import OCEL

START = datetime(2024, 1, 1)


def test_a_long_chain_is_one_component(spark):
    ids = [*range(1, 1000), 0]
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [*ids, 5000]], "id long")
    labels = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert labels == dict.fromkeys(ids, 0) | {5000: 5000}


def order_log(spark):
    """Objects in components of one to eight, their events, and what a union-find says about them."""
    objects = [(f"o{i:02}", "order" if i % 5 else "customer", None, None) for i in range(30)]
    links = [(f"e{i}", f"o{i:02}") for i in range(30)] + [(f"e{i}", f"o{i + 1:02}") for i in range(29) if i % 8 > 1]
    events = [(f"e{i}", "pay" if i == 4 else "pick", START, None) for i in range(30)]
    root = {o[0]: o[0] for o in objects}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_event = {}
    for e, o in links:
        first = by_event.setdefault(e, o)
        root[max(find(first), find(o))] = min(find(first), find(o))
    log = OCEL(
        spark.createDataFrame(events, "event_id string, activity string, ts timestamp, order_total double"),
        spark.createDataFrame(objects, "object_id string, object_type string, status string, weight_kg double"),
        spark.createDataFrame([(*x, "q") for x in links], "event_id string, object_id string, qualifier string"),
    )
    return log, {o: find(o) for o in root}, by_event


def test_component_counts_and_filters_match_a_union_find(spark):
    log, component, _ = order_log(spark)
    sizes = {c: sum(x == c for x in component.values()) for c in component.values()}
    rows = ops.ocel_components(log).collect()
    assert {r.object_id: (r.component_id, r.n_objects) for r in rows} == {o: (c, sizes[c]) for o, c in component.items()}

    def kept(*how):
        return {r.object_id for r in ops.filter_ocel_cc(log, *how).objects.collect()}

    assert kept("object", "o05") == {o for o, c in component.items() if c == component["o05"]}
    assert kept("activity", "pay") == {o for o, c in component.items() if c == component["o04"]}
    assert kept("otype", "customer") == {o for o, c in component.items() if any(component[f"o{i:02}"] == c for i in range(0, 30, 5))}
    assert kept("length", (2, 7)) == {o for o, c in component.items() if 2 <= sizes[c] <= 7}


def test_a_batch_that_grows_is_merged_to_the_end(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/odd/claim_events.parquet")
    source, table = f"{tmp_path}/events", f"{tmp_path}/table"
    raw.where("event_id % 2 = 0").write.parquet(source)
    first = merge_claim_batches(spark, source, table).count()
    raw.where("event_id % 2 = 1").write.mode("append").parquet(source)
    merged = merge_claim_batches(spark, source, table)
    valid = raw.where("case_id is not null and activity is not null and ts is not null")
    assert first < merged.count() == valid.select("event_id").distinct().count()
    assert merge_claim_batches(spark, source, table).count() == merged.count()


def test_xes_with_a_repeated_key_loads_through_the_general_loader(spark, tmp_path):
    # made-up log: the event names its cost twice
    text = """<log><trace><string key="concept:name" value="c1"/><string key="product" value="car"/>
    <event><string key="concept:name" value="A"/><date key="time:timestamp" value="2024-01-01T00:00:00.000Z"/>
    <string key="cost" value="1"/><string key="cost" value="2"/></event></trace></log>"""
    with gzip.open(f"{tmp_path}/log.xes.gz", "wt") as f:
        f.write(text)
    (row,) = load_event_log(spark, f"{tmp_path}/log.xes.gz").collect()
    assert (row.case_id, row.activity, row.attributes, row.trace_attributes) == ("c1", "A", {"cost": "1"}, {"product": "car"})


def claim_rows(spark, cases):
    rows = [(c, "x", START + timedelta(hours=i), i, r) for c, turns in cases.items() for i, r in enumerate(turns)]
    return spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq long, resource string")


def test_work_that_returns_within_the_window_counts(spark):
    log = claim_rows(spark, {"c1": "ABA", "c2": "ABCA", "c3": "AAB"})
    found = {n: {(r.source, r.target): r.n for r in org.subcontracting_network(log, n).collect()} for n in (2, 3)}
    assert found == {2: {("A", "B"): 1}, 3: {("A", "B"): 2, ("A", "C"): 1}}


@pytest.mark.parametrize("count", [3, 7])
def test_constant_profiles_have_no_similarity(spark, count):
    rows = [(f"c{i}", a, START, i, r) for i in range(count) for a in "xyz" for r in ("even", "other")]
    rows += [("c", "x", START, 99, "other")]
    log = spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq long, resource string")
    assert [r.similarity for r in org.resource_similarity(log).collect()] == [None]


def test_shares_of_roles_are_shares(spark, data_root):
    from tracemill.plans.analyses import organizational_analysis

    roles = organizational_analysis(spark, f"{data_root}/sf0.001").where(F.col("section") == "role").collect()
    assert roles and all(0 < r.share <= 1 for r in roles)


def odd_order_log(spark):
    """Links and events listed twice, an event without an activity, an object without a link and one that is alone."""
    hour = timedelta(hours=1)
    events = [("e1", "pick", START), ("e2", None, START + hour), ("e2", None, START + hour), ("e3", "pack", START + 3 * hour)]
    objects = [("a", "order"), ("b", "order"), ("c", "carrier"), ("d", "order")]
    links = [("e1", "a", "q"), ("e1", "a", "q"), ("e1", "a", None), ("e1", "c", "q"), ("e2", "a", "q"), ("e3", "b", "q")]
    return OCEL(
        spark.createDataFrame(events, "event_id string, activity string, ts timestamp"),
        spark.createDataFrame(objects, "object_id string, object_type string"),
        spark.createDataFrame(links, "event_id string, object_id string, qualifier string"),
    )


def test_object_profile_of_repeated_and_missing_values(spark):
    rows = ops.object_type_profile(odd_order_log(spark), "order").collect()
    assert {r.feature: (r.n_objects, r.mean, r.p50, r.max) for r in rows} == {
        "n_events": (2, 2.0, 2.0, 3.0), "n_activities": (2, 1.0, 1.0, 1.0), "lifetime_s": (2, 1800.0, 1800.0, 3600.0), "n_related": (2, 0.5, 0.5, 1.0),
    }
    assert ops.object_type_profile(odd_order_log(spark), "parcel").collect() == []


def test_object_profile_of_an_event_without_a_time_and_a_link_without_an_object(spark):
    log = odd_order_log(spark)
    events = log.events.union(spark.createDataFrame([("e4", "ship", None)], log.events.schema))
    links = log.relations.union(spark.createDataFrame([("e4", "b", "q"), ("e3", None, "q"), (None, "b", "q")], log.relations.schema))
    rows = ops.object_type_profile(OCEL(events, log.objects, links), "order").collect()
    assert {r.feature: (r.n_objects, r.mean, r.p50, r.max) for r in rows} == {
        "n_events": (2, 2.5, 2.5, 3.0), "n_activities": (2, 1.5, 1.5, 2.0), "lifetime_s": (2, 1800.0, 1800.0, 3600.0), "n_related": (2, 0.5, 0.5, 1.0),
    }


def test_filtered_links_of_repeated_and_missing_values(spark):
    """An event listed again with another time or activity keeps both, as its links can't tell them apart."""
    log = odd_order_log(spark)
    late = START + timedelta(hours=9)
    log = OCEL(log.events.union(spark.createDataFrame([("e3", "send", late), (None, "pack", START)], log.events.schema)), log.objects, log.relations)
    pick, pack, send = ("e1", "pick", START), ("e3", "pack", START + timedelta(hours=3)), ("e3", "send", late)

    def found(kept):
        return sorted(((r.event_id, r.activity, r.ts), r.object_id, r.qualifier or "") for r in kept.links().collect())

    early = ops.filter_ocel_time_range(log, START, START + timedelta(minutes=59))
    assert found(early) == [(pick, "a", ""), (pick, "a", "q"), (pick, "a", "q"), (pick, "c", "q")]
    assert sorted(r.object_id for r in early.objects.collect()) == ["a", "c"] and early.events.count() == 1
    assert found(ops.filter_ocel_object_types(early, ["carrier"])) == [(pick, "c", "q")]
    assert found(ops.filter_ocel_time_range(log, late, late)) == [(pack, "b", "q"), (send, "b", "q")]
    assert found(ops.filter_ocel_time_range(log, late + timedelta(1), late + timedelta(2))) == []
