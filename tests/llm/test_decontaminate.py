"""Benchmark passages in documents against a search for every window."""

import random
import re

import pytest
from pyspark.sql import types as T

from tracemill.llm.decontaminate import find_contamination

ITEMS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(docs, items, size):
    for text in docs:
        have, hit, found = words(text), set(), set()
        for item, passage in items:
            want = words(passage)
            n = min(size, len(want))
            for i in range(len(want) - n + 1 if n else 0):
                for j in range(len(have) - n + 1):
                    if have[j : j + n] == want[i : i + n]:
                        hit |= set(range(j, j + n))
                        found.add(str(item))
        yield len(have), len(hit), sorted(found)


@pytest.mark.parametrize("size", [10, 3, 1])
def test_hits_match_a_search_for_every_window(spark, documents, size):
    rng = random.Random(size)
    pool = ["the", "Été", "x1", "of", "日本", "answer", "is"]
    passages = [" ".join(rng.choices(pool, k=rng.choice([1, 2, 5, 9, 10, 11, 30]))) for _ in range(12)]
    items = [*enumerate(passages), (3, passages[7]), (40, None), (41, "?!"), (42, "")]
    docs = [None, "", "...", passages[0].upper().replace(" ", " -- ")]
    docs += [" ".join([*rng.choices(pool, k=rng.randint(0, 15)), rng.choice(passages), *rng.choices(pool, k=rng.randint(0, 15))]) for _ in range(40)]
    rows = find_contamination(documents(docs), spark.createDataFrame(items, ITEMS), size).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == dict(enumerate(by_search(docs, items, size)))


def test_without_items_or_documents(spark, documents):
    none = spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.n_hit) for r in find_contamination(documents(["a b"]), none).collect()] == [(2, 0)]
    assert find_contamination(documents([]), none).count() == 0
