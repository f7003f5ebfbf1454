"""How two activities follow each other in one trace, for all its pairs of activities at once."""

from __future__ import annotations

import numpy as np

#: Rules on the order of two activities ``a`` and ``b`` that both occur; rule i holds if bit i of a pair is set.
PAIR_RULES = (
    "response", "precedence", "altresponse", "altprecedence", "chainresponse", "chainprecedence",
    "succession", "altsuccession", "chainsuccession", "nonsuccession", "nonchainsuccession",
)


def pair_rules(trace: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """The trace's activities with their places, and ``bits[a, b]``: the rules that hold for each pair.

    One scan of the trace keeps where each activity came last, so the work is events times activities.
    """
    place: dict[str, int] = {}
    steps = [place.setdefault(a, len(place)) for a in trace]
    k = len(place)
    first, last = np.full(k, -1), np.full(k, -1)
    alt_response, alt_precedence = np.ones((2, k, k), bool)
    next_to = np.zeros((k, k), np.int64)
    for i, x in enumerate(steps):
        since = last > last[x]  # what has happened since this activity came last
        if last[x] >= 0:
            alt_response[x] &= since
        else:
            first[x] = i
        alt_precedence[:, x] &= since
        if i:
            next_to[steps[i - 1], x] += 1
        last[x] = i
    count = np.bincount(steps, minlength=k)
    response, precedence = last[:, None] < last, first[:, None] < first
    alt_response &= response
    chain_response, chain_precedence = next_to == count[:, None], next_to == count
    rules = (
        response, precedence, alt_response, alt_precedence, chain_response, chain_precedence,
        response & precedence, alt_response & alt_precedence, chain_response & chain_precedence,
        first[:, None] > last, next_to == 0,
    )
    return place, sum(held.astype(np.int64) << i for i, held in enumerate(rules))
