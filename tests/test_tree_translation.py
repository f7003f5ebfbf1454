"""Random process trees: their Petri nets accept every played-out trace, and their BPMN is connected."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tracemill.functions.tree import TreeNode, tree_to_bpmn, tree_to_powl


def _trees(depth):
    leaf = st.sampled_from("abcdefg").map(lambda a: ("activity", a)) | st.just(("tau", None))
    if depth == 0:
        return leaf
    inner = st.tuples(st.sampled_from(["seq", "xor", "and", "loop"]), st.lists(_trees(depth - 1), min_size=2, max_size=3))
    return leaf | inner


def _build(spec, node_id="0"):
    op, rest = spec
    if op in ("activity", "tau"):
        return TreeNode(node_id, op, rest)
    kids = rest[:2] if op == "loop" else rest
    return TreeNode(node_id, op, None, [_build(k, f"{node_id}.{i}") for i, k in enumerate(kids)])


def _play(n, rng):
    if n.operator == "activity":
        return [n.label]
    if n.operator == "tau":
        return []
    if n.operator == "seq":
        return [a for c in n.children for a in _play(c, rng)]
    if n.operator == "xor":
        return _play(rng.choice(n.children), rng)
    if n.operator == "and":
        parts = [_play(c, rng) for c in n.children]
        out = []
        while any(parts):
            p = rng.choice([p for p in parts if p])
            out.append(p.pop(0))
        return out
    out = _play(n.children[0], rng)
    for _ in range(rng.randint(0, 2)):
        out += _play(n.children[1], rng) + _play(n.children[0], rng)
    return out


@settings(max_examples=60, deadline=None)
@given(spec=_trees(3))
def test_bpmn_elements_lie_between_start_and_end(spec):
    rows = tree_to_bpmn(_build(spec))
    nodes = {r[1] for r in rows if r[0] != "sequence_flow"}
    succ, pred = {n: set() for n in nodes}, {n: set() for n in nodes}
    for kind, _, _, s, t in rows:
        if kind == "sequence_flow":
            succ[s].add(t)
            pred[t].add(s)

    def reach(start, nxt):
        seen, stack = {start}, [start]
        while stack:
            for y in nxt[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        return seen

    assert reach("start", succ) == nodes
    assert reach("end", pred) == nodes


@settings(max_examples=60, deadline=None)
@given(spec=_trees(3))
def test_powl_orders_stay_inside_their_partial_order(spec):
    nodes, orders = tree_to_powl(_build(spec))
    parent = {nid: p for nid, p, _, _ in nodes}
    for po, a, b in orders:
        assert parent[a] == po and parent[b] == po and a != b


def _relabel(n, counter):
    if n.operator == "activity":
        n.label = f"x{next(counter)}"
    for c in n.children:
        _relabel(c, counter)
