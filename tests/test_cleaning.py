"""Cleaning a raw log: what is repaired is reported, and a clean log stays as it is. The rows are made up."""

from datetime import datetime, timedelta

from tracemill.session import scratch_dir
from tracemill.sources.claims import CLAIM_EVENTS_SCHEMA
from tracemill.sources.cleaning import clean_claim_log

LABELS = ["Pay Claim", "Pay Claim", " pay  claim ", "PAY\tCLAIM", "Ünder  Review", "ünder review", "Under Review", None, "", " "]


def _write(spark, labels):
    start, path = datetime(2024, 1, 1), scratch_dir(spark, "raw")
    rows = [(i, "c1", a, start + timedelta(hours=i), None, "car", float("nan"), 1.5, start, None) for i, a in enumerate(labels)]
    spark.createDataFrame(rows + rows[:3], CLAIM_EVENTS_SCHEMA).write.parquet(path)
    return path


def test_spellings_repeats_and_reports(spark):
    base = scratch_dir(spark, "clean")
    log = clean_claim_log(spark, _write(spark, LABELS), base).orderBy("seq").collect()
    assert [r.activity for r in log] == ["Pay Claim"] * 4 + ["Ünder  Review"] * 2 + ["Under Review", "", ""]
    assert [r.recorded_activity for r in log] == [a for a in LABELS if a is not None]
    assert {r.amount for r in log} == {None}
    assert tuple(spark.read.parquet(f"{base}/report").first()) == (13, 1, 3, 9)
    spellings = {tuple(r) for r in spark.read.parquet(f"{base}/spellings").collect()}
    assert spellings == {(" pay  claim ", "Pay Claim", 1), ("PAY\tCLAIM", "Pay Claim", 1), ("ünder review", "Ünder  Review", 1), (" ", "", 1)}


def test_clean_labels_stay(spark):
    first = clean_claim_log(spark, _write(spark, LABELS), scratch_dir(spark, "clean")).orderBy("seq")
    labels = [r.activity for r in first.collect()]
    base = scratch_dir(spark, "clean")
    again = clean_claim_log(spark, _write(spark, labels), base).orderBy("seq")
    assert [r.activity for r in again.collect()] == labels
    assert spark.read.parquet(f"{base}/spellings").count() == 0


def test_empty_log(spark):
    assert clean_claim_log(spark, _write(spark, []), scratch_dir(spark, "clean")).count() == 0
