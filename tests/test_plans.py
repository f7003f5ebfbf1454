"""Plan checks: relational jobs stay on the JVM, filters reach the scan, scans read only needed columns."""

import os

import pytest

from tracemill.operators import ocel as ops
from tracemill.plans import claims, orders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["describe_log", "variant_counts", "dfg_performance", "directly_follows_graph", "filter_cases_intersecting",
     "handover_network", "temporal_profile", "case_duration_stats"],
)
def test_relational_jobs_have_no_python_stage(spark, data_root, name):
    plan = _plan(getattr(claims, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(p in plan for p in PYTHON_NODES), plan


def test_event_window_filter_reaches_the_scan(spark, data_root):
    plan = _plan(claims.filter_events_in_window(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("PushedFilters" in s and "ts" in s.split("PushedFilters")[1] for s in scan), scan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(claims.directly_follows_graph(spark, os.path.join(data_root, "sf0.001")))
    read = [s for s in plan.splitlines() if "ReadSchema" in s]
    assert read and all("note" not in s.split("ReadSchema")[1] and "amount" not in s.split("ReadSchema")[1] for s in read)


def _reads(df) -> str:
    return " ".join(df.inputFiles())


@pytest.mark.parametrize("name", ["object", "activity", "otype", "length"])
def test_component_filters_clean_the_links_once(spark, data_root, name):
    kept = getattr(orders, f"filter_ocel_cc_{name}")(spark, os.path.join(data_root, "sf0.001"))
    assert "order-links" in _reads(kept) and "oc_relations" not in _reads(kept)


def test_filter_impact_cleans_the_links_once(spark, data_root):
    impact = orders.ocel_filter_impact(spark, os.path.join(data_root, "sf0.001"))
    assert "order-links" in _reads(impact) and "oc_relations" not in _reads(impact)


def test_nets_from_graphs_flatten_the_log_once(spark, data_root):
    nets = orders.oc_petri_net_from_dfg(spark, os.path.join(data_root, "sf0.001"))
    assert "object-events" in _reads(nets) and "oc_relations" not in _reads(nets)


def test_object_profile_joins_the_log_once(spark, data_root):
    profile = orders.object_type_profile(spark, os.path.join(data_root, "sf0.001"))
    assert "object-profile" in _reads(profile) and "oc_relations" not in _reads(profile)


def test_object_features_find_the_objects_of_a_type_once(spark, data_root):
    log = orders.orders(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(ops.object_features(log, "order"))
    assert plan.count("ReadSchema: struct<object_id:string,object_type:string>") == 1, plan


@pytest.mark.parametrize("name", ["time_range", "event_attribute", "object_attribute", "object_types"])
def test_filtered_links_are_cleaned_and_filtered_once(spark, data_root, name):
    plan = _plan(getattr(orders, f"filter_ocel_{name}")(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("oc_relations.parquet") == 1, plan
