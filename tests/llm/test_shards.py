"""Shards: sizes, reproducibility, and the permutation."""

import pytest
from pyspark.sql import functions as F

from tracemill.llm.shards import assign_shards, permuted


@pytest.mark.parametrize("total", [1, 2, 3, 7, 50, 1000])
def test_every_number_gets_a_place_of_its_own(spark, total):
    rows = spark.range(total).select(permuted(F.col("id"), F.lit(total), 5).alias("place")).collect()
    assert sorted(r.place for r in rows) == list(range(total))
    assert total < 50 or [r.place for r in rows] != list(range(total))


def test_shards_are_even_and_do_not_depend_on_partitions(documents):
    rows = [(i % 70 if i % 9 else None, None if i % 11 == 0 else f"text {i % 5}", "en", None) for i in range(503)]
    placed = [sorted(map(tuple, assign_shards(documents(rows, n), 7).collect()), key=str) for n in (2, 9)]
    assert placed[0] == placed[1]
    assert sorted((r[:-2] for r in placed[0]), key=str) == sorted(rows, key=str)
    slots = [sorted(r[-1] for r in placed[0] if r[-2] == shard) for shard in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {71, 72}


def test_an_empty_table_gives_no_rows(documents):
    assert assign_shards(documents([]), 4).count() == 0


def test_clashing_columns(documents):
    rows = documents([f"text {i}" for i in range(50)])
    plain = {r.doc_id: (r.shard, r.slot) for r in assign_shards(rows.select("doc_id", "text"), 4).collect()}
    taken = rows.select("doc_id", "text", F.lit("x").alias("shard"), F.rand().alias("slot"))
    assert {r.doc_id: (r.shard, r.slot) for r in assign_shards(taken, 4).collect()} == plain
    counted = assign_shards(rows.select("doc_id", F.lit(7).alias("row_number"), F.lit(8).alias("row_count")), 4)
    assert counted.columns == ["doc_id", "row_number", "row_count", "shard", "slot"]
    assert {(r.row_number, r.row_count) for r in counted.collect()} == {(7, 8)}
