"""Log-skeleton relations with and without noise, against a direct reading of the definitions."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tracemill.operators.constraints import log_skeleton

TRACES = ["abcd"] * 6 + ["acbd"] * 2 + ["abbd", "ad", "dabc", "bcca", "e"]


def expected(noise):
    cases = [list(t) for t in TRACES]
    activities = sorted({x for t in cases for x in t})
    rows = set()
    for a in activities:
        having = [t for t in cases if a in t]
        for b in activities:
            if a == b:
                continue
            holds = {
                "equivalence": lambda t: t.count(a) == t.count(b),
                "always_after": lambda t: b in t and t[::-1].index(b) < t[::-1].index(a),
                "always_before": lambda t: b in t and t.index(b) < t.index(a),
                "never_together": lambda t: b not in t,
                "directly_follows": lambda t: (a, b) in zip(t, t[1:], strict=False),
            }
            for relation, rule in holds.items():
                if sum(not rule(t) for t in having) <= noise * len(having) + 1e-9:
                    rows.add((relation, a, b, None))
        covered = 0
        for n, k in sorted(Counter(t.count(a) for t in cases).items(), key=lambda x: (-x[1], x[0])):
            if covered < (1 - noise) * len(cases) - 1e-9:
                rows.add(("activ_freq", a, None, n))
            covered += k
    return rows


@pytest.mark.parametrize("noise", [0.0, 0.2, 0.5])
def test_relations_by_noise(spark, noise):
    start = datetime(2024, 1, 1)
    events = [(f"c{i}", x, start + timedelta(hours=j), j) for i, t in enumerate(TRACES) for j, x in enumerate(t)]
    log = spark.createDataFrame(events, "case_id string, activity string, ts timestamp, seq long")
    found = [tuple(r) for r in log_skeleton(log, noise).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(noise)


def test_noise_is_a_share(spark):
    log = spark.createDataFrame([], "case_id string, activity string, ts timestamp, seq long")
    with pytest.raises(ValueError):
        log_skeleton(log, 1.5)
    assert log_skeleton(log).count() == 0
