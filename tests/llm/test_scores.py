"""The masked language model, chunk deduplication and exact search."""

import random

import numpy as np
import pytest

from tracemill.llm import pseudo_likelihood, topk
from tracemill.llm.chunks import repeated_chunks


def test_shuffled_letters_score_below_held_out_text(documents):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["the", "cat", "sat", "on", "mats", "often"], k=80)) for _ in range(60)]
    network = pseudo_likelihood.train_network(documents(texts[:50]))
    mixed = ["".join(rng.sample(t, len(t))) for t in texts[50:]]
    rows = pseudo_likelihood.score_documents(documents([*texts[50:], *mixed, None, ""]), network).collect()
    score = {r.doc_id: r.score for r in rows}
    assert min(score[i] for i in range(10)) > max(score[i] for i in range(10, 20)) + 1
    assert {(r.n_tokens, r.log_likelihood, r.score) for r in rows if r.doc_id >= 20} == {(0, 0.0, None)}


def test_random_letters_of_the_same_script_score_below_the_text(documents):
    """The words are made up for the test; the others keep their lengths."""
    rng = random.Random(3)
    for words in ("снег дом река мост ветер окно", "山川 花鳥 風月 春夏 秋冬"):
        texts = [" ".join(rng.choices(words.split(), k=80)) for _ in range(40)]
        letters = sorted(set(words) - {" "})
        mixed = ["".join(c if c == " " else rng.choice(letters) for c in t) for t in texts[30:]]
        network = pseudo_likelihood.train_network(documents(texts[:30]))
        score = {r.doc_id: r.score for r in pseudo_likelihood.score_documents(documents([*texts[30:], *mixed]), network).collect()}
        assert min(score[i] for i in range(10)) > max(score[i] for i in range(10, 20)) + 0.5


def test_tokens_are_pieces_of_words_and_stay_in_their_text():
    texts = [b"ab cd", b"cd", b"", b" \n", b"abcdefgh ab abcdefghcd", b"ab"]
    token, at = pseudo_likelihood.tokens(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert np.diff(at).tolist() == [2, 1, 0, 0, 4, 1]
    ab, cd, long = token[0], token[1], token[3]
    assert token.tolist() == [ab, cd, cd, long, ab, long, cd, ab] and len({ab, cd, long}) == 3
    line, place = pseudo_likelihood.spaced(token, at)
    assert line[place].tolist() == token.tolist() and np.diff(place).tolist() == [1, 5, 13, 1, 1, 1, 5]


def test_gradients_match_small_changes_of_the_weights():
    draw, outside = np.random.default_rng(0), np.full(4, pseudo_likelihood.OUTSIDE)
    network = pseudo_likelihood.WindowNetwork()
    network.weights = {k: v.astype(np.float64) + 0.1 * draw.normal(size=v.shape) for k, v in network.weights.items()}
    line = np.concatenate([outside, [3, 9, 3], draw.integers(0, 1 << 16, 9), outside, [3, 70], outside])
    for name, (rows, part) in network.gradient(line).items():
        whole = np.zeros_like(network.weights[name])
        whole[rows] = part
        values = network.weights[name].ravel()
        for i in np.argsort(-np.abs(whole).ravel())[:5]:
            old, cost = values[i], []
            for change in (1e-5, -1e-5):
                values[i] = old + change
                cost.append(-network.log_probability(line).sum())
            values[i] = old
            assert np.isclose((cost[0] - cost[1]) / 2e-5, whole.ravel()[i], rtol=1e-5, atol=1e-7)


def test_a_pass_takes_its_share_of_the_texts_however_few_there_are(spark):
    weights = pseudo_likelihood.WindowNetwork().weights
    first = lambda *others: pseudo_likelihood._train_pass(spark.createDataFrame([(t,) for t in ("the cat sat on the mat", *others)], "text string").coalesce(1), weights, 0, "text")
    one, other = first("a", "b", "c", "d"), first("snow fell on the river", "e", "f", "g")
    assert all(np.array_equal(one[k], other[k]) for k in weights) and not np.array_equal(one["bias"], weights["bias"])


def test_a_model_without_documents_scores_nothing(documents):
    network = pseudo_likelihood.train_network(documents([None]))
    assert pseudo_likelihood.score_documents(documents([]), network).count() == 0


def test_shared_passages_are_removed_once_whatever_stands_before(documents):
    rng = random.Random(2)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage, unique = sentence(60), [sentence(60) for _ in range(30)]
    texts = [*unique, *(f"{sentence(i)} {passage} {sentence(9)}" for i in range(20)), passage, None, ""]
    rows = {r.doc_id: r for r in repeated_chunks(documents(texts)).collect()}
    assert not any(rows[i].removed for i in range(31))  # texts of their own, and the first with the passage
    for i in range(31, 51):
        inside = texts[i].index(passage)
        (run,) = rows[i].removed
        assert inside - 32 <= run.start and run.start + run.size <= inside + len(passage) + 10 and run.size > 150
    assert rows[51].n_chunks == rows[52].n_chunks == 0


def test_copies_of_short_texts_are_removed_whole(documents):
    texts = ["404 Not Found", "404 Not Found", "a text of its own", "404 Not Found", "x", "x", "forty bytes of text, in one or two chunks", "forty bytes of text, in one or two chunks"]
    rows = {r.doc_id: [tuple(run) for run in r.removed] for r in repeated_chunks(documents(texts)).collect()}
    assert rows == {i: [(0, len(t))] if t in texts[:i] else [] for i, t in enumerate(texts)}


def by_products(rows, k, size=1024.0):
    """The best products of every query, from all pairs."""
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            whole[i] = np.floor(np.array(v, np.float64) * size).astype(np.int64)
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_search_matches_all_products(spark, spread):
    """With lengths that differ a lot and hardly, with ties, and with vectors that take no part."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(5, 8))
    rows = [(i, (np.exp(spread * draw.normal()) * (centres[i % 5] + 0.2 * draw.normal(size=8))).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(i, rows[i % 7][1]) for i in range(1500, 1600)]
    rows += [(1600, None), (1610, [None] * 8), (1620, [float("nan")] * 8), (1630, [float("inf")] + [0.0] * 7), (1640, [0.0] * 8), (1650, [1.0, 2.0]), (None, [1.0] * 8), (1660, [])]
    found = topk.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == sorted(by_products(rows, 10))


def test_repeated_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr(topk, "STRIPE", 16)
    monkeypatch.setattr(topk, "CHUNK", 3)
    rng = random.Random(8)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(60)]
    schema = "vec_id long, embedding array<double>"
    once, often = (topk.top_products(spark.createDataFrame(r, schema), "vec_id % 10 = 0", 5).collect() for r in (rows, rows * 2 + rows[:20] * 9))
    assert sorted(map(tuple, often)) == sorted(map(tuple, once)) and len(once) == 30


def test_no_vectors_give_no_products(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk.top_products(empty, "vec_id % 10 = 0").count() == 0
