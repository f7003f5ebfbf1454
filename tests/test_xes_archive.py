"""An archived log comes back with every event, attribute and character."""

from datetime import datetime

import pytest

from tracemill.session import scratch_dir
from tracemill.sources.xes_archive import read_xes_archive, write_xes_archive, xes_lines


def test_every_value_comes_back_from_plain_and_compressed_files(spark):
    texts = ["", " ", "null", "a\nb\r\nc\td ", '<&>"\'', "é 山 😀", "\x02,\\", None, "\ufffe x"]
    t = datetime(2024, 3, 1, 12, 0, 0, 123456)
    rows = [(f"case {i % 6}\n", text or "x", t, i, text, "home" if i % 6 < 3 else f"line {i % 5}", 0.1 * i if i % 2 else None, i % 3 == 0) for i, text in enumerate(texts * 4)]
    rows += [("case 0\n", "tie", t, 0, "r", "home", float("inf"), None)] * 2
    log = spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq long, resource string, line string, amount double, done boolean")
    path = scratch_dir(spark, "archive")
    assert write_xes_archive(log, path, ("line",), events_per_document=8) == 5
    names = [f.rsplit("/", 1)[-1] for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).toPandas()["path"]]
    assert {n.split(".", 1)[1].split(".", 1)[-1] for n in names} <= {"xes", "xes.gz", "gz"} and any(n.endswith(".xes") for n in names) and any(n.endswith(".xes.gz") for n in names)
    back = read_xes_archive(spark, path)
    assert dict(back.dtypes) == {**dict(log.dtypes), "position": "int"}
    clean = lambda x: x.replace("\x02", "").replace("\ufffe", "") if isinstance(x, str) else x
    got = sorted((tuple(r) for r in back.select(log.columns).collect()), key=repr)
    assert got == sorted((tuple(map(clean, r)) for r in rows), key=repr)
    assert {(r.case_id, r.position) for r in back.collect()} == {(c, p) for c in {r[0] for r in rows} for p in range(sum(r[0] == c for r in rows))}
    once = spark.read.text(path, recursiveFileLookup=True).where("value like '%<trace>%' and value like '%key=\"line\"%<event>%'").count()
    assert once == 3  # the cases whose events share a line


def test_a_column_without_an_xes_type_is_refused(spark):
    log = spark.sql("select 'a' case_id, 'b' activity, timestamp'2024-01-01' ts, 1L seq, array(1) list")
    with pytest.raises(ValueError, match="list"):
        write_xes_archive(log, scratch_dir(spark, "archive"))


def test_lines_are_made_in_one_pass_over_the_log(spark, tmp_path):
    log = spark.range(9).selectExpr("concat('c', id % 3) case_id", "'a' activity", "timestamp'2024-01-01' ts", "id seq", "'x' line")
    log.write.parquet(f"{tmp_path}/log")
    plan = xes_lines(spark.read.parquet(f"{tmp_path}/log"), 2, ("line",))._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Join")] == [1, 1, 0], plan


def test_shared_values_with_nulls_repeats_and_events_without_a_case(spark):
    t = datetime(2024, 3, 1)
    values = {"all": ["x", "x"], "some": ["x", None], "none": [None, None], "two": ["x", "y"], "": ["x"], None: ["x", "x"]}
    rows = [(case, "a", t, 1, value) for case, of_case in values.items() for value in of_case]
    log = spark.createDataFrame(rows, "case_id string, activity string, ts timestamp, seq long, line string")
    path = scratch_dir(spark, "archive")
    write_xes_archive(log, path, ("line",))
    back = read_xes_archive(spark, path).select(log.columns).collect()
    assert sorted(map(tuple, back), key=repr) == sorted((r for r in rows if r[0] is not None), key=repr)
    shared = spark.read.text(path, recursiveFileLookup=True).where("value like '%<trace>%key=\"line\"%<event>%'")
    assert {r.value.split('value="')[1].split('"')[0] for r in shared.collect()} == {"all", ""}
    write_xes_archive(log.where("case_id is null"), scratch_dir(spark, "archive"), ("line",))


def test_only_text_is_searched_for_characters_to_escape(spark):
    log = spark.sql("select 'a' case_id, 'b' activity, timestamp'2024-01-01' ts, id seq, id / 3 amount, id > 1 done from range(3)")
    plan = xes_lines(log, 2)._jdf.queryExecution().analyzed().toString()
    assert "regexp_replace(activity" in plan and "regexp_replace(cast(" not in plan, plan
