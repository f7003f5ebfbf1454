"""Places of the alpha miner against a search through all pairs of activity sets."""

import random
from itertools import chain, combinations

import pytest

from tracemill.operators.constraints import alpha_place_sets


def _subsets(acts):
    return [set(s) for s in chain.from_iterable(combinations(acts, n) for n in range(1, len(acts) + 1))]


@pytest.mark.parametrize("seed", range(25))
def test_places_are_the_maximal_pairs(seed):
    rng = random.Random(seed)
    acts = "abcde"
    follows = {(a, b) for a in acts for b in acts if rng.random() < 0.3}
    apart = {(a, b) for a in acts for b in acts if (a, b) not in follows and (b, a) not in follows}
    alone = [s for s in _subsets(acts) if all((x, y) in apart for x in s for y in s)]
    pairs = [(A, B) for A in alone for B in alone if all((a, b) in follows and (b, a) not in follows for a in A for b in B)]
    largest = [(sorted(A), sorted(B)) for A, B in pairs if not any((A, B) != (C, D) and A <= C and B <= D for C, D in pairs)]
    assert alpha_place_sets(acts, follows, ["a"], ["e"]) == sorted([*largest, ([], ["a"]), (["e"], [])])


def test_a_wide_choice_is_one_place():
    before, after = ([f"{x}{i:02}" for i in range(40)] for x in "ab")
    follows = {(a, b) for a in before for b in after}
    assert alpha_place_sets(before + after, follows, before, after) == sorted([(before, after), ([], before), (after, [])])
