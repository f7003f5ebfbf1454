"""The stages of the corpus pipeline, each on its own input and one after the other."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture
def folder(spark, documents, tmp_path):
    rng = random.Random(8)
    clean = [sentence(rng, 120) for _ in range(30)]
    shared, leak = sentence(rng, 55), sentence(rng, 30)
    rows = [(i, t, "en", "web") for i, t in enumerate(clean)]
    rows += [(100 + i, f"{sentence(rng, 60)} {shared} {sentence(rng, 60)}", "en", None) for i in range(5)]
    rows += [(200, clean[0], "en", None), (201, clean[1].upper().replace(" ", "  "), "en", None), (2, clean[2], "en", "web"), (None, clean[3], None, None)]
    rows += [(300, f"{sentence(rng, 80)} {leak[20:]} {sentence(rng, 80)}", "en", None), (301, "12 !? 34", "en", None), (302, None, None, None), (303, "", "en", None)]
    documents(rows).withColumns({"score": F.lit(7), "rest": F.lit("x"), "kept": F.lit(1)}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), shared


def test_clean_documents_pass_and_the_others_are_dealt_with(spark, folder):
    path, shared = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, path).cache()
        assert docs.columns == columns
        seen[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: -1 if i is None else i)
    clean, passages = list(range(30)), list(range(100, 105))
    assert seen["language"] == [None, 0, 1, 2, *clean[2:], *passages, 200, 201, 300]
    assert seen["near_duplicates"] == seen["repeated_passages"] == [*clean, *passages, 300]
    assert seen["benchmark_passages"] == [*clean, *passages]
    assert sum(shared[5:-5] in r.text for r in docs.collect()) == 1
    assert all(r.score == 7 and r.rest == "x" and r.kept == 1 for r in docs.collect())


def test_the_whole_pipeline_gives_tokens_of_what_is_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder[0]).collect()
    assert len(rows) == 35 and all(r.restored and r.token_ids for r in rows)


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0
