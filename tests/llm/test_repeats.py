"""Removal of repeated byte strings against a search for every string."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tracemill.llm import repeats
from tracemill.llm.blocks import BLOCK_BYTES


def by_search(texts, length):
    """Kept bytes and removed runs of every text, from a count of all strings of the length."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = [(len(x), x[0]) for x in re.findall(rb"\x00+|\x01+", bytes(gone))]
        yield bytes(b for b, g in zip(d, gone, strict=True) if not g), [n for n, kind in runs if kind]


def corpus(rng, length):
    letters = "abcdefgh é日"
    passages = ["".join(rng.choices(letters, k=rng.randint(length // 2, 3 * length))) for _ in range(8)]
    texts = [None, "", "short", "a" * 5 * length, "ab" * 3 * length, passages[0], passages[0]]
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(passages)
            if rng.random() < 0.6:
                at = rng.randrange(len(part))
                part = part[:at] + rng.choice(["", "X", "é"]) + part[at + rng.randint(0, 2) :]
            parts.append(part[rng.randint(0, 30) :])
            parts.append("".join(rng.choices(letters, k=rng.randint(0, length))))
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("length", [40, 9])
def test_kept_bytes_match_a_search_for_every_string(documents, length):
    texts = corpus(random.Random(length), length)
    rows = repeats.remove_repeats(documents(texts), length).collect()
    got = {r.doc_id: (bytes(r.kept), [s.size for s in r.removed]) for r in rows}
    assert got == dict(enumerate(by_search(texts, length)))
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) for r in rows)


def by_first_place(texts, length):
    """Kept bytes of every text when each string stays where it stands first, texts in the order of their digests."""
    data = {hashlib.md5(t.encode()).digest(): t.encode() for t in texts}
    first = {}
    for key, d in sorted(data.items()):
        for i in range(len(d) - length + 1):
            first.setdefault(d[i : i + length], (key, i))
    for t in texts:
        d, key = t.encode(), hashlib.md5(t.encode()).digest()
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if first[d[i : i + length]] != (key, i):
                gone[i : i + length] = b"\1" * length
        yield bytes(b for b, g in zip(d, gone, strict=True) if not g)


@pytest.mark.parametrize("length", [40, 9])
def test_one_occurrence_stays_of_passages_inside_larger_repeats(documents, length):
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choices("abcdefgh é日", k=n))
    texts = [t or "" for t in corpus(rng, length)]
    for _ in range(12):
        passage = letters(length + rng.randint(0, length))
        for _ in range(3):
            left, right = letters(2 * length), letters(2 * length)
            texts += [letters(length) + left + passage + right + letters(length) for _ in range(rng.randint(2, 3))]
    rows = repeats.remove_repeats(documents(texts), length, keep_first=True).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(by_first_place(texts, length)))


def test_a_text_longer_than_a_block_is_read_in_pieces(documents):
    rng = random.Random(2)
    long = "".join(rng.choices("abcdefghijklmnop", k=BLOCK_BYTES + 5000))
    texts = [long, long[BLOCK_BYTES - 300 : BLOCK_BYTES + 200] + "Z" * 30, long[100:700]]
    rows = repeats.remove_repeats(documents(texts), 100).collect()
    got = {r.doc_id: (bytes(r.kept), [s.size for s in r.removed]) for r in rows}
    assert got == dict(enumerate(by_search(texts, 100)))


def test_an_empty_table_gives_no_rows(documents):
    assert repeats.remove_repeats(documents([])).count() == 0


def test_other_columns_stay(documents):
    rows = repeats.remove_repeats(documents(["x" * 500]).selectExpr("doc_id", "text", "1 as core", "2 as start", "3 as kept")).collect()
    assert [(r.core, r.start, bytes(r.kept)) for r in rows] == [(1, 2, b"")]


def test_clashing_columns(documents):
    from pyspark.sql import functions as F

    rows = documents(["shared passage " * 2 + "one", "two " + "shared passage " * 2, None, "three"])
    named = rows.select("doc_id", F.col("text").alias("repeats"), F.col("doc_id").alias("text_key"), F.lit(1).alias("removed"))
    got = {r.doc_id: (r.repeats, r.text_key, bytes(r.kept), r.removed) for r in repeats.remove_repeats(named, 12, text="repeats").collect()}
    want = {r.doc_id: (r.text, r.doc_id, bytes(r.kept), r.removed) for r in repeats.remove_repeats(rows, 12).collect()}
    assert got == want and any(removed for *_, removed in want.values())
