"""Near-duplicates by shared word shingles against a comparison of all pairs."""

import random
import re

import numpy as np

from tracemill.llm import set_join


def shingles(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def by_all_pairs(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                group[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[find(i)] = min(r[0], least.get(find(i), r[0]))
    return [(r[0], len(s), least.get(find(i))) for i, (r, s) in enumerate(zip(rows, sets, strict=True))]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up(rng):
    """Texts made up for the test: families of copies with few to many edits, odd texts, and repeated rows."""
    sentence = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    texts = [None, "", " \n\t", "one", "One", "two words", "TWO\twords", "a b c d", "a b c d e", "É é ß", "é é ß"]
    common = sentence(60)
    for size, family in ((100, 25), (400, 30), (60, 10)):
        base = sentence(size)
        texts += [edited(rng, base, rng.randrange(0, size // 20 + 2)) for _ in range(family)]
    texts += [" ".join([*common, *sentence(30)]) for _ in range(30)]
    rows = [(i + 1, t, "en", "web") for i, t in enumerate(texts)]
    return [*rows, rows[15], rows[15], (None, texts[15], None, None), (None, "alone of all", None, None), (None, None, None, None)]


def test_groups_match_a_comparison_of_all_pairs(documents):
    rows = made_up(random.Random(4))
    got = sorted(map(tuple, set_join.set_groups(documents(rows)).collect()), key=str)
    assert got == sorted(by_all_pairs(rows), key=str)


def test_large_nodes_branch_and_end_in_tiles(documents, monkeypatch):
    monkeypatch.setattr(set_join, "SMALL", 8)
    monkeypatch.setattr(set_join, "TILE", 4)
    monkeypatch.setattr(set_join, "LEVELS", 1)
    rows = made_up(random.Random(6))
    got = sorted(map(tuple, set_join.set_groups(documents(rows)).collect()), key=str)
    assert got == sorted(by_all_pairs(rows), key=str)


def test_an_empty_table_gives_no_rows(documents):
    assert set_join.set_groups(documents([])).count() == 0


def test_equal_tokens_estimate_the_similarity():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 3000, np.uint64)
    a, b = np.sort(hashes[:2500]), np.sort(hashes[500:])
    tokens = set_join.signatures(np.concatenate([a, b]), np.array([0, 2500, 5000]))
    assert abs(np.mean(tokens[0] == tokens[1]) - 2 / 3) < 0.2
