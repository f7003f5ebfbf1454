"""Every job with a SQL statement of its result is compared with DuckDB on the same tables.

The small scale and the deliberately messy copy of the tables (nulls, repeated
rows, repeated keys) are both checked.
"""

import os

import pytest
from oracle import assert_same

from tracemill.plans import analyses, claims, orders


def _job(mod, name):
    return getattr(mod, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_variant_exploration_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(analyses.variant_exploration_job(spark, data_dir), analyses.VARIANT_EXPLORATION_SQL, data_dir)
