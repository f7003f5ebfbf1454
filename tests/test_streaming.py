"""Stream jobs on tiny arriving files built here: late events, restarts and skipped rows."""

from datetime import datetime, timedelta

from tracemill.session import scratch_dir
from tracemill.sources.claims import CLAIM_EVENTS_SCHEMA
from tracemill.streaming.claims import claim_event_stream, directly_follows_changes, run_directly_follows, run_hourly_activity_counts

T0 = datetime(2024, 3, 1, 9, 0, 0)


def _arrive(spark, folder, rows):
    full = [(eid, case, act, ts, None, "motor", None, None, ts + timedelta(days=lag), None) for eid, case, act, ts, lag in rows]
    spark.createDataFrame(full, CLAIM_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _edges(df):
    return {(r.source, r.target): r.n for r in df.collect()}


def test_late_event_replaces_a_pair(spark):
    folder, table, ckpt = (scratch_dir(spark, k) for k in ("in", "table", "ckpt"))
    _arrive(spark, folder, [(1, "c1", "A", T0, 0), (3, "c1", "C", T0 + timedelta(hours=2), 0),
                            (10, "c2", "A", T0, 0), (11, "c2", "C", T0 + timedelta(hours=1), 0)])
    assert _edges(run_directly_follows(spark, folder, table, ckpt)) == {("A", "C"): 2}
    # B of case c1 happened between A and C but arrives days later; a row without activity is skipped
    _arrive(spark, folder, [(2, "c1", "B", T0 + timedelta(hours=1), 5), (4, "c1", None, T0, 5)])
    assert _edges(run_directly_follows(spark, folder, table, ckpt)) == {("A", "C"): 1, ("A", "B"): 1, ("B", "C"): 1}
    # a restart with nothing new changes nothing
    assert _edges(run_directly_follows(spark, folder, table, ckpt)) == {("A", "C"): 1, ("A", "B"): 1, ("B", "C"): 1}


def test_ties_on_time_follow_the_event_number(spark):
    folder, table, ckpt = (scratch_dir(spark, k) for k in ("in", "table", "ckpt"))
    _arrive(spark, folder, [(7, "c1", "Y", T0, 0), (5, "c1", "X", T0, 0)])
    assert _edges(run_directly_follows(spark, folder, table, ckpt)) == {("X", "Y"): 1}


def test_hourly_counts_take_late_rows_and_repeats(spark):
    folder, table, ckpt = (scratch_dir(spark, k) for k in ("in", "table", "ckpt"))
    _arrive(spark, folder, [(1, "c1", "A", T0 + timedelta(minutes=5), 0), (2, "c1", "A", T0 + timedelta(minutes=50), 0)])
    run_hourly_activity_counts(spark, folder, table, ckpt)
    # the same row again (a repeat) and a row for the same hour arriving a week late
    _arrive(spark, folder, [(2, "c1", "A", T0 + timedelta(minutes=50), 7), (3, "c2", "B", T0 + timedelta(minutes=59), 7)])
    got = {(r.window_start, r.activity): r.n_events for r in run_hourly_activity_counts(spark, folder, table, ckpt).collect()}
    assert got == {(T0, "A"): 3, (T0, "B"): 1}


def test_pairs_need_no_python_call_for_each_case(spark):
    folder = scratch_dir(spark, "in")
    _arrive(spark, folder, [(1, "c1", "A", T0, 0)])
    changes = directly_follows_changes(claim_event_stream(spark, folder))
    assert changes.columns == ["source", "target", "delta"]
    assert "Pandas" not in changes._jdf.queryExecution().analyzed().toString()
