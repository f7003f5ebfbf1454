"""Bad arguments raise ValueError before any work starts."""

from datetime import datetime

import pytest

from tracemill.operators import filters, ocel, org, profiles
from tracemill.operators.inductive import discover_log_tree
from tracemill.operators.nets import discover_petri_net

T0 = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def log(spark):
    rows = [("c1", "a", T0, 1, "r1"), ("c1", "b", T0.replace(hour=1), 2, "r2"), ("c2", "a", T0.replace(day=2), 3, None)]
    return spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq bigint, resource string")


@pytest.mark.parametrize(
    "call",
    [
        lambda log: filters.filter_case_size(log, 5, 2),
        lambda log: filters.filter_case_size(log, -1, 2),
        lambda log: filters.filter_case_performance(log, 10.0, 1.0),
        lambda log: filters.filter_time_range(log, T0, T0.replace(day=2), mode="traces_overlapping"),
        lambda log: filters.filter_time_range(log, T0.replace(day=3), T0),
        lambda log: filters.filter_attribute_values(log, "activity", []),
        lambda log: filters.filter_attribute_values(log, "no_such_column", ["a"]),
        lambda log: filters.filter_attribute_values(log, "activity", ["a"], level="object"),
        lambda log: filters.filter_variants(log),
        lambda log: filters.filter_variants(log, top_k=2, variants_list=[["a"]]),
        lambda log: filters.filter_variants(log, top_k=0),
        lambda log: profiles.performance_spectrum(log, ["a"]),
        lambda log: org.subcontracting_network(log, 1),
        lambda log: discover_petri_net(log, "genetic"),
        lambda log: discover_petri_net(log, "inductive", noise=1.5),
        lambda log: discover_log_tree(log, noise=-0.1),
    ],
)
def test_bad_arguments_raise(log, call):
    with pytest.raises(ValueError):
        call(log)


def test_bad_component_strategy_raises(spark, data_root):
    import os

    from tracemill.plans.orders import orders

    o = orders(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(ValueError):
        ocel.filter_ocel_cc(o, "colour", "red")
    with pytest.raises(ValueError):
        ocel.filter_ocel_attribute(o, "activity", [], level="event")
