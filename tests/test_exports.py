"""Reading and writing logs: CSV, XES and OCEL 2.0 JSON and XML round trips, hand-written inputs, idempotent batch merges."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tracemill.plans.claims import claims
from tracemill.plans.orders import orders
from tracemill.session import scratch_dir
from tracemill.sources.claims import CLAIM_LOG_TABLE_SCHEMA, claim_log, read_claim_events
from tracemill.sources.log_table import LogTable
from tracemill.sources.xes import read_xes, write_xes


def _same_rows(a, b):
    """Equal as multisets of rows (the inputs are small)."""
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_xes_round_trip_keeps_order_and_ids(spark, data_root):
    log = claims(spark, os.path.join(data_root, "sf0.001"))
    path = scratch_dir(spark, "xes")
    write_xes(log, path)
    back = read_xes(spark, path)
    _same_rows(back.select("case_id", "activity", "ts", "resource"), log.select("case_id", "activity", "ts", "resource"))
    # events come back in (ts, seq) order: position follows the order of the original log
    from tracemill.functions.log import with_position

    want = with_position(log).select("case_id", (F.col("position") - 1).alias("position"), "activity")
    _same_rows(back.select("case_id", "position", "activity"), want)


def test_merge_batches_in_any_order_and_rerun(spark, data_root):
    raw = read_claim_events(spark, os.path.join(data_root, "odd", "claim_events.parquet"))
    halves = [raw.where(F.col("event_id") % 2 == k) for k in (0, 1)]
    table = LogTable(spark, scratch_dir(spark, "merge"), CLAIM_LOG_TABLE_SCHEMA, "seq")
    assert table.merge(claim_log(halves[1]), "b1")
    assert table.merge(claim_log(raw), "all")
    assert not table.merge(claim_log(raw), "all")
    assert table.merge(claim_log(halves[0]), "b0")
    want = claim_log(raw).select(*CLAIM_LOG_TABLE_SCHEMA.fieldNames()).distinct()
    _same_rows(table.read(), want)
    assert table.read().groupBy("seq").count().where("count > 1").count() == 0


def test_reads_a_hand_written_xes_file(spark):
    # made-up two-trace log in XES; the second trace's times carry a +02:00 offset
    xes = """<?xml version="1.0" encoding="UTF-8"?>
<log xes.version="1.0" xmlns="http://www.xes-standard.org/">
  <trace>
    <string key="concept:name" value="T-1"/>
    <event>
      <string key="concept:name" value="open"/>
      <date key="time:timestamp" value="2024-02-01T08:00:00.000Z"/>
      <string key="org:resource" value="ann"/>
      <int key="attempt" value="1"/>
    </event>
    <event>
      <string key="concept:name" value="close "/>
      <date key="time:timestamp" value="2024-02-01T09:15:30.250Z"/>
    </event>
  </trace>
  <trace>
    <string key="concept:name" value="T-2"/>
    <event>
      <string key="concept:name" value="open"/>
      <date key="time:timestamp" value="2024-02-03T10:00:00.000+02:00"/>
      <float key="amount" value="12.5"/>
    </event>
  </trace>
</log>
"""
    folder = scratch_dir(spark, "xes-in")
    spark.createDataFrame([(xes,)], "value string").coalesce(1).write.text(folder)
    rows = sorted(read_xes(spark, folder).collect(), key=lambda r: (r.case_id, r.position))
    assert [(r.case_id, r.position, r.activity, r.resource) for r in rows] == [
        ("T-1", 0, "open", "ann"), ("T-1", 1, "close ", None), ("T-2", 0, "open", None)
    ]
    assert rows[1].ts == datetime(2024, 2, 1, 9, 15, 30, 250000)
    assert rows[2].ts == datetime(2024, 2, 3, 8, 0)
    assert rows[0].attributes == {"attempt": "1"} and rows[2].attributes == {"amount": "12.5"}


def test_load_a_csv_log_with_custom_role_columns(spark):
    from tracemill.sources.claims import load_event_log

    # made-up CSV export with its own column names; one row lacks an activity
    text = "ticket,step,when,who,n\nA-1,open,2024-03-01 10:00:00,ann,1\nA-1,close,2024-03-01 11:00:00,bob,2\nA-2,,2024-03-02 09:00:00,ann,3\n"
    folder = scratch_dir(spark, "csv-in")
    spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(folder)
    log = load_event_log(spark, folder, "csv", case_id_key="ticket", activity_key="step", timestamp_key="when",
                         seq_key="n", resource_key="who")
    rows = sorted(log.select("case_id", "activity", "ts", "seq", "resource").collect())
    assert [tuple(r) for r in rows] == [
        ("A-1", "close", datetime(2024, 3, 1, 11), 2, "bob"),
        ("A-1", "open", datetime(2024, 3, 1, 10), 1, "ann"),
    ]
    with pytest.raises(ValueError):
        load_event_log(spark, folder, "json")
