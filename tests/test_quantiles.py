"""Exact quantiles of large, tied, tiny and empty groups, against numpy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracemill.functions.quantiles import ACCURACY, aggregate_with_quantiles

QUANTILES = {"least": 0.0, "p50": 0.5, "p90": 0.9, "p999": 0.999, "most": 1.0}


@pytest.fixture(scope="module")
def groups():
    draw = np.random.default_rng(3)
    return {
        "large": draw.lognormal(20, 3, 20 * ACCURACY).astype(np.int64),
        "tied": draw.choice([1, 1, 1, 7, 1_000_000], 3 * ACCURACY),
        "small": draw.integers(0, 1 << 40, 251),
        "edge": draw.integers(0, 1 << 40, ACCURACY + 1),
        "two": np.array([10, 21]),
        "one": np.array([5]),
        None: np.array([4, 4, 9]),
    }


def test_quantiles_are_exact(spark, groups):
    frame = pd.concat([pd.DataFrame({"name": name, "v": values}) for name, values in groups.items()])
    rows = spark.createDataFrame(frame, "name string, v long")
    rows = rows.unionByName(spark.createDataFrame([("empty", None), ("two", None)], rows.schema)).repartition(7)
    found = {r["name"]: r for r in aggregate_with_quantiles(rows, ["name"], "v", QUANTILES, F.count("v").alias("n")).collect()}
    assert found.keys() == {*groups, "empty"}
    for name, values in groups.items():
        assert found[name]["n"] == len(values)
        for column, p in QUANTILES.items():
            assert found[name][column] == pytest.approx(np.quantile(values, p), rel=1e-12)
    assert found["empty"]["n"] == 0 and found["empty"]["p50"] is None


def test_quantiles_of_a_whole_table(spark, groups):
    rows = spark.createDataFrame(pd.DataFrame({"v": groups["large"]}))
    (row,) = aggregate_with_quantiles(rows, [], "v", QUANTILES, unit=1e6).collect()
    assert list(row) == pytest.approx([np.quantile(groups["large"], p) / 1e6 for p in QUANTILES.values()], rel=1e-12)
    (none,) = aggregate_with_quantiles(rows.where("v < 0"), [], "v", QUANTILES).collect()
    assert list(none) == [None] * len(QUANTILES)
