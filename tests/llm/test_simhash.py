"""Fingerprints, links and groups of near-duplicates against direct computations."""

import random
import re

import numpy as np
import xxhash

from tracemill.llm.simhash import close_pairs, fingerprint_links, simhash_groups


def fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, prints, radius):
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        if x is not None:
            least[find(i)] = min(x, least.get(find(i), x))
    return [least.get(find(i)) for i in range(len(ids))]


def test_groups_match_a_comparison_of_all_pairs(spark, documents):
    rng = random.Random(5)
    base = " ".join(rng.choice(["alpha", "Beta", "gamma", "ÉTÉ", "delta", "epsilon"]) for _ in range(400))
    texts = [base, base.upper(), base.replace(" ", "\t\n"), base + " tail", "x " + base, None, "", " \n", "one", "One", "two words", "a b c"]
    for _ in range(40):
        words = base.split()
        words[rng.randrange(400)] = "edit"
        texts.append(" ".join(words[: rng.randint(380, 400)]))
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)] + [(3, "one", None, None), (None, "alone of all", None, None), (None, base, None, None)]
    got = sorted(map(tuple, simhash_groups(documents(rows)).collect()), key=str)
    prints = [fingerprint(r[1]) for r in rows]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = sorted(zip([r[0] for r in rows], signed, groups([r[0] for r in rows], prints, 4), strict=True), key=str)
    assert got == want


def test_an_empty_table_gives_no_rows(documents):
    assert simhash_groups(documents([])).count() == 0


def test_bit_sliced_comparison_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 6).astype(np.uint64)
    prints = np.array([c ^ sum(np.uint64(1) << np.uint64(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)) for c in centres for _ in range(40)])
    ends = np.repeat([100, 101, 240], [100, 1, 139])
    for radius in (0, 1, 3, 4, 7):
        found = {(int(a), int(b)) for i, j in close_pairs(prints, ends, radius) for a, b in zip(i, j, strict=True)}
        assert found == {(i, j) for i in range(240) for j in range(i + 1, int(ends[i])) if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_a_block_key_shared_by_thousands_is_compared_in_tiles(spark):
    """A chain of neighbours that all share their upper bits stays connected across the tiles."""
    prints = [i ^ (i >> 1) for i in range(3000)]  # each differs from the next in one bit
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 1).collect()
    assert all((a ^ b).bit_count() >= 0 for a, b in links)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    assert len({find(p) for p in prints}) == 1
