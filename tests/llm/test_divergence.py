"""Distances between sources against a direct computation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tracemill.llm import divergence


def by_definition(rows, least=10, top=10):
    groups, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    for language in holding:
        kept = {t for t, n in holding[language].items() if n >= least}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own = {s: shares(c) for (x, s), c in groups.items() if x == language}
        every = shares(sum((c for (x, _), c in groups.items() if x == language), Counter()))
        for s, p in own.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != s)
            yield from ((language, s, "pair", other, -v, rank) for rank, (v, _, other) in enumerate(pairs, 1))
            marks = sorted((-apart(p[t], every[t]), t.encode(), t) for t in kept if groups[language, s][t] and p[t] > every[t])
            yield from ((language, s, "term", t, -v, rank) for rank, (v, _, t) in enumerate(marks[:top], 1))


def test_distances_match_a_direct_computation(documents, monkeypatch):
    """With several blocks and tiles, sources without terms, a language without kept terms, and odd rows."""
    monkeypatch.setattr(divergence, "BLOCK", 16)
    monkeypatch.setattr(divergence, "TILE", 3)
    monkeypatch.setattr(divergence, "PART", 40)
    monkeypatch.setattr(divergence, "ENTRIES", 50)
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("wort", "Été", "дом", "x", "山") for b in "abcdefghijklm"]
    rows = []
    for i in range(300):
        source = rng.choice(["a", "b", "ü", "d", "e", "f", "g", None])
        some = words[: 10 + 7 * (ord(source[0]) % 8 if source else 3)]
        rows.append((i, rng.choice([" ", ", ", "\x00-", "_7"]).join(rng.choices(some, k=rng.randrange(40))), rng.choice(["en", "en", "de", None]), source))
    rows += [(900, None, "en", "null text"), (901, "", "en", "a"), (902, "12 34", "de", "no terms"), (903, "rare words", "fr", "a"), (904, "rare", "fr", "b"), (905, "alone", "it", "a"), rows[0], rows[0]]
    assert sorted(map(tuple, divergence.source_divergence(documents(rows)).collect())) == sorted(by_definition(rows))


def test_an_empty_table_has_no_sources(documents):
    assert divergence.source_divergence(documents([])).count() == 0


def test_equal_subtrees_are_one_node():
    trees = divergence.SegmentTrees(np.array([[5, 1, 0, 0, 0, 0], [5, 1, 0, 0, 0, 7], [5, 1, 0, 0, 0, 0]]))
    assert trees.roots[0] == trees.roots[2] != trees.roots[1]
    assert [level.shape[-1] for level in trees.levels] == [2, 3, 4, 5]


def test_shares_stay_exact_for_large_counts():
    counts = [0, 1, 10**12, 9 * 10**14]
    assert divergence.share(np.array(counts), 10**15 + 7).tolist() == [1 + 10**9 * (c + 2) // (10**15 + 7) for c in counts]
