"""Properties over generated logs: results agree with brute force and do not depend on row order."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracemill.functions.gaps import GapMoments
from tracemill.functions.log import directly_follows, following, variants, with_position
from tracemill.operators import discovery, filters

T0 = datetime(2024, 1, 1)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

# a case is a list of (activity, minutes after the case start); equal minutes are ties broken by seq
cases_strategy = st.lists(
    st.lists(st.tuples(st.sampled_from("abcde"), st.integers(0, 30)), min_size=1, max_size=7),
    min_size=1,
    max_size=12,
)


def _rows(cases):
    rows, seq = [], 0
    for i, events in enumerate(cases):
        for a, minute in events:
            seq += 1
            rows.append((f"c{i}", a, T0 + timedelta(days=i, minutes=minute), seq, "r" + a if seq % 3 else None))
    return rows


def _log(spark, cases):
    return spark.createDataFrame(_rows(cases), "case_id string, activity string, ts timestamp, seq bigint, resource string")


def _ordered(cases):
    out = []
    seq = 0
    for i, events in enumerate(cases):
        evs = []
        for a, minute in events:
            seq += 1
            evs.append((minute, seq, a))
        out.append([(m, a) for m, _, a in sorted(evs)])
    return out


@SETTINGS
@given(cases=cases_strategy)
def test_edge_counts_sum_to_events_minus_cases(spark, cases):
    log = _log(spark, cases)
    edges = directly_follows(log).groupBy("source", "target").count()
    total = edges.agg(F.sum("count")).first()[0] or 0
    assert total == sum(len(c) for c in cases) - len(cases)
    assert variants(log).agg(F.sum("n_cases")).first()[0] == len(cases)


@SETTINGS
@given(cases=cases_strategy)
def test_temporal_profile_matches_brute_force(spark, cases):
    _check_profile(_log(spark, cases), cases)


def test_gap_sums_go_on_in_the_next_portion():
    rng = np.random.default_rng(1)
    case, times = np.repeat(np.arange(4), [50, 1, 70, 30]).astype(str), np.sort(rng.integers(10**15, 11 * 10**14, 151))
    columns = [pa.array(case), pa.array(rng.choice(list("abc"), 151)), times]
    whole, parts = GapMoments(), GapMoments()
    whole.add(*columns)
    for i in range(0, 151, 7):
        parts.add(*(c[i : i + 7] for c in columns))
    rows = [{r["source"] + r["target"]: r for b in m.rows() for r in b.to_pylist()} for m in (whole, parts)]
    assert rows[0].keys() == rows[1].keys() and len(rows[0]) == 9
    for pair, row in rows[0].items():
        assert all(np.isclose(row[k], rows[1][pair][k], rtol=1e-12) for k in ("n", "mean", "squares"))


def test_temporal_profile_of_long_cases(spark):
    """From a table in memory and a stored one, with gaps far apart and all alike."""
    from tracemill.session import scratch_dir

    rng = np.random.default_rng(0)
    cases = [[("abcde"[rng.integers(5)], int(rng.integers(0, 2_000_000))) for _ in range(90)] for _ in range(3)]
    cases += [[("a", 5), ("b", 5)], [("c", 0)], *[[("x", i), ("y", i + 1_440_000)] for i in range(40)]]
    log = _log(spark, cases)
    path = scratch_dir(spark, "long-cases")
    log.write.parquet(path)
    for table in (log, spark.read.parquet(path)):
        profile = _check_profile(table.select("case_id", "activity", "ts", "seq"), cases)
        assert profile["x", "y"] == (40, 86_400_000.0, 0.0)


def _check_profile(log, cases):
    got = {(r.source, r.target): (r.n, r.mean_s, r.std_s) for r in discovery.temporal_profile(log).collect()}
    gaps: dict = {}
    for evs in _ordered(cases):
        for i in range(len(evs)):
            for j in range(i + 1, len(evs)):
                gaps.setdefault((evs[i][1], evs[j][1]), []).append(60.0 * (evs[j][0] - evs[i][0]))
    assert set(got) == set(gaps)
    for k, g in gaps.items():
        n, mean, std = got[k]
        assert n == len(g)
        assert np.isclose(mean, np.mean(g), rtol=1e-9, atol=1e-6)
        assert np.isclose(std, np.std(g, ddof=1) if len(g) > 1 else 0.0, rtol=1e-7, atol=1e-6)
    return got


@SETTINGS
@given(cases=cases_strategy, keep=st.sets(st.sampled_from("abcde")))
def test_keep_and_drop_partition_the_log(spark, cases, keep):
    log = _log(spark, cases)
    values = sorted(keep) or ["a"]
    kept = filters.filter_attribute_values(log, "activity", values, retain=True).count()
    dropped = filters.filter_attribute_values(log, "activity", values, retain=False).count()
    assert kept + dropped == log.count()
    kept_cases = filters.filter_attribute_values(log, "activity", values, retain=True, level="case")
    dropped_cases = filters.filter_attribute_values(log, "activity", values, retain=False, level="case")
    assert kept_cases.count() + dropped_cases.count() == log.count()


def _lcs(x, y):
    t = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x)):
        for j in range(len(y)):
            t[i + 1][j + 1] = t[i][j] + 1 if x[i] == y[j] else max(t[i][j + 1], t[i + 1][j])
    return t[-1][-1]


def _by_case(log):
    events = {}
    for r in sorted(log.collect(), key=lambda r: (r.case_id, r.ts, r.seq)):
        events.setdefault(r.case_id, []).append(r)
    return events


@SETTINGS
@given(cases=cases_strategy, days=st.sampled_from([0, 1, 20, 45]))
def test_events_see_what_follows_in_later_months(spark, cases, days):
    """Events ``days`` times their minute apart lie in one part of their case or in many."""
    log = _log(spark, cases).withColumn("ts", F.expr(f"ts + make_interval(0, 0, 0, minute(ts) * {days})")).repartition("case_id")
    events = _by_case(log)
    ahead = {(r.case_id, r.seq): r for r in following(log, ["activity", "ts"], 2).collect()}
    assert len(ahead) == log.count()
    places = {(r.case_id, r.seq): r.pos for r in with_position(log, "pos").collect()}
    pairs = directly_follows(log, extra=("resource",)).collect()
    want = []
    for case, rows in events.items():
        for i, row in enumerate(rows):
            found = ahead[case, row.seq]
            for k in (1, 2):
                later = rows[i + k] if i + k < len(rows) else None
                assert (found[f"activity_{k}"], found[f"ts_{k}"]) == ((later.activity, later.ts) if later else (None, None))
            assert places[case, row.seq] == i + 1
        want += [(case, a.activity, b.activity, a.ts, b.ts, a.resource, b.resource, (b.ts - a.ts).total_seconds()) for a, b in zip(rows, rows[1:])]
    assert sorted(map(tuple, pairs), key=repr) == sorted(want, key=repr)


@SETTINGS
@given(cases=cases_strategy, parts=st.integers(1, 5))
def test_case_filters_ignore_row_order(spark, cases, parts):
    log = _log(spark, cases)
    shuffled = log.repartition(parts).orderBy(F.rand(parts))
    start, end = T0 + timedelta(days=2), T0 + timedelta(days=6, minutes=10)
    for mode in ("events", "traces_contained", "traces_intersecting", "traces_starting_in", "traces_completing_in_exclude"):
        a = filters.filter_time_range(log, start, end, mode).select("case_id", "seq").collect()
        b = filters.filter_time_range(shuffled, start, end, mode).select("case_id", "seq").collect()
        assert sorted(map(tuple, a)) == sorted(map(tuple, b)), mode
