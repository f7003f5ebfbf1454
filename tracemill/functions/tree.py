"""Process trees and the models built from them: Petri nets, BPMN and POWL.

A process tree is a model, not data: its size is set by the activity alphabet
(every leaf is an activity or a silent step), so a discovered tree is
collected, with a size check, and translated here block by block.

Translations:

* Petri net: every block is a single-entry, single-exit workflow net placed
  between an entry and an exit place; sequences add places between children,
  parallel blocks add silent split and join transitions, loops add silent
  enter and exit transitions around the body, and redo parts run from the
  body's exit back to its entry. The composed net is sound.
* BPMN: tasks for activities, exclusive gateways for choices and loops,
  parallel gateways for concurrency, one start and one end event.
* POWL: sequences and parallel blocks (nested ones flattened) become partial
  orders over their children; choices and loops stay operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tracemill.sources.nets import PetriNet, build_net

MAX_TREE_NODES = 100_000


@dataclass
class TreeNode:
    node_id: str
    operator: str
    label: str | None
    children: list["TreeNode"] = field(default_factory=list)


def build_tree(rows: list[tuple[str, str, str | None]]) -> TreeNode:
    """Assemble ``(node_id, operator, label)`` rows with path ids into a tree."""
    if len(rows) > MAX_TREE_NODES:
        raise ValueError(f"{len(rows)} tree nodes exceed the limit of {MAX_TREE_NODES}")
    nodes = {nid: TreeNode(nid, op, label) for nid, op, label in rows}
    for nid, node in nodes.items():
        if "." in nid:
            nodes[nid.rsplit(".", 1)[0]].children.append(node)
    for node in nodes.values():
        node.children.sort(key=lambda c: int(c.node_id.rsplit(".", 1)[1]))
    return nodes["0"]


def _pid(node_id: str) -> str:
    return node_id.replace(".", "_")


def tree_to_net(root: TreeNode, net_id: str) -> PetriNet:
    places = ["source", "sink"]
    trans: list[dict] = []
    arcs: list[tuple[str, str]] = []

    def transition(tid: str, label: str | None, src: list[str], dst: list[str]) -> None:
        trans.append({"node_id": tid, "node_kind": "transition", "label": label})
        arcs.extend((p, tid) for p in src)
        arcs.extend((tid, p) for p in dst)

    def place(name: str) -> str:
        places.append(name)
        return name

    def emit(n: TreeNode, entry: str, exit_: str) -> None:
        key = _pid(n.node_id)
        if n.operator in ("activity", "tau"):
            transition(f"t_{key}", n.label if n.operator == "activity" else None, [entry], [exit_])
        elif n.operator == "xor":
            for c in n.children:
                emit(c, entry, exit_)
        elif n.operator == "seq":
            cur = entry
            for i, c in enumerate(n.children):
                nxt = exit_ if i == len(n.children) - 1 else place(f"p_{key}_{i + 1}")
                emit(c, cur, nxt)
                cur = nxt
        elif n.operator == "and":
            ins = [place(f"p_{key}_{i}_in") for i in range(len(n.children))]
            outs = [place(f"p_{key}_{i}_out") for i in range(len(n.children))]
            transition(f"t_{key}_split", None, [entry], ins)
            transition(f"t_{key}_join", None, outs, [exit_])
            for c, a, b in zip(n.children, ins, outs):
                emit(c, a, b)
        elif n.operator == "loop":
            p_in, p_out = place(f"p_{key}_in"), place(f"p_{key}_out")
            transition(f"t_{key}_enter", None, [entry], [p_in])
            transition(f"t_{key}_exit", None, [p_out], [exit_])
            emit(n.children[0], p_in, p_out)
            for c in n.children[1:]:
                emit(c, p_out, p_in)
        else:
            raise ValueError(f"unknown tree operator {n.operator!r}")

    emit(root, "source", "sink")
    nodes = [
        {"node_id": p, "node_kind": "place", "label": None, "initial_tokens": int(p == "source"), "final_tokens": int(p == "sink")}
        for p in places
    ] + trans
    return build_net(net_id, nodes, arcs)


def net_rows(net: PetriNet) -> list[tuple]:
    """``(element, element_id, label, source_id, target_id, initial_tokens, final_tokens)`` rows.

    An arc carries the label of the transition it touches.
    """
    rows = [("place", p, None, None, None, net.initial[i], net.final[i]) for i, p in enumerate(net.places)]
    rows += [("transition", t, label, None, None, 0, 0) for t, label in net.transitions]
    for ti, (t, label) in enumerate(net.transitions):
        rows += [("arc", f"{net.places[p]}->{t}", label, net.places[p], t, 0, 0) for p in net.pre[ti]]
        rows += [("arc", f"{t}->{net.places[p]}", label, t, net.places[p], 0, 0) for p in net.post[ti]]
    return rows


def tree_to_bpmn(root: TreeNode) -> list[tuple[str, str, str | None, str | None, str | None]]:
    """``(element, element_id, label, source_id, target_id)`` rows of a BPMN process."""
    rows: list[tuple] = [("start_event", "start", None, None, None), ("end_event", "end", None, None, None)]

    def flow(a: str, b: str) -> None:
        rows.append(("sequence_flow", f"{a}->{b}", None, a, b))

    def emit(n: TreeNode):
        key = _pid(n.node_id)
        if n.operator == "activity":
            rows.append(("task", f"task_{key}", n.label, None, None))
            return f"task_{key}", f"task_{key}"
        if n.operator == "tau":
            return None
        if n.operator == "seq":
            frags = [f for f in (emit(c) for c in n.children) if f is not None]
            if not frags:
                return None
            for a, b in zip(frags, frags[1:]):
                flow(a[1], b[0])
            return frags[0][0], frags[-1][1]
        if n.operator in ("xor", "and"):
            kind = "exclusive_gateway" if n.operator == "xor" else "parallel_gateway"
            split, join = f"{n.operator}_split_{key}", f"{n.operator}_join_{key}"
            rows.append((kind, split, None, None, None))
            rows.append((kind, join, None, None, None))
            for c in n.children:
                f = emit(c)
                if f is None:
                    flow(split, join)
                else:
                    flow(split, f[0])
                    flow(f[1], join)
            return split, join
        if n.operator == "loop":
            entry, decide = f"loop_join_{key}", f"loop_split_{key}"
            rows.append(("exclusive_gateway", entry, None, None, None))
            rows.append(("exclusive_gateway", decide, None, None, None))
            body = emit(n.children[0])
            if body is None:
                flow(entry, decide)
            else:
                flow(entry, body[0])
                flow(body[1], decide)
            for c in n.children[1:]:
                f = emit(c)
                if f is None:
                    flow(decide, entry)
                else:
                    flow(decide, f[0])
                    flow(f[1], entry)
            return entry, decide
        raise ValueError(f"unknown tree operator {n.operator!r}")

    frag = emit(root)
    if frag is None:
        flow("start", "end")
    else:
        flow("start", frag[0])
        flow(frag[1], "end")
    return rows


def _labels(n: TreeNode) -> set[str]:
    return {n.label} - {None} if not n.children else set().union(*map(_labels, n.children))


def refined_order(members: list[TreeNode], edges: set[tuple[str, str]], follows: set[tuple[str, str]]) -> set[tuple[str, str]]:
    """The order of a block's members with what the log adds to it, without edges that others imply.

    ``follows`` holds the pairs of activities of which the second ever comes after the first. One member comes
    before another if their activities were seen in this order and never in the other.
    """
    after = {m.node_id: {b for a, b in edges if a == m.node_id} for m in members}
    for _ in members:  # what comes after what comes after, and so on
        after = {a: later.union(*(after[b] for b in later)) for a, later in after.items()}
    labels = {m.node_id: _labels(m) for m in members}
    for a in after:
        for b in after:
            seen = any((x, y) in follows for x in labels[a] for y in labels[b])
            back = any((y, x) in follows for x in labels[a] for y in labels[b])
            if a != b and seen and not back and b not in after[a] and a not in after[b]:
                for c in after:
                    if c == a or a in after[c]:
                        after[c] |= {b} | after[b]
    return {(a, b) for a, later in after.items() for b in later if not any(b in after[c] for c in later)}


def tree_to_powl(root: TreeNode, follows: set[tuple[str, str]] | None = None) -> tuple[list[tuple], list[tuple]]:
    """POWL nodes ``(node_id, parent_id, operator, label)`` and orders ``(parent_id, before_id, after_id)``.

    Operators: partial_order, xor, loop, activity, tau. A tree knows only sequences and full concurrency; with
    ``follows``, the pairs of activities of which the second ever comes after the first in the log, steps that are
    only partly ordered get that order (see :func:`refined_order`). Inside loops the tree's order stays.
    """
    nodes: list[tuple] = []
    orders: list[tuple] = []

    def order_members(n: TreeNode) -> tuple[list[TreeNode], set[tuple[str, str]], list[TreeNode], list[TreeNode]]:
        """Members of the partial order a seq/and block flattens into, its order, and its minimal and maximal members."""
        if n.operator not in ("seq", "and"):
            return [n], set(), [n], [n]
        parts = [order_members(c) for c in n.children]
        members = [m for p in parts for m in p[0]]
        edges = set().union(*(p[1] for p in parts))
        if n.operator == "and":
            return members, edges, [m for p in parts for m in p[2]], [m for p in parts for m in p[3]]
        for a, b in zip(parts, parts[1:]):
            edges |= {(x.node_id, y.node_id) for x in a[3] for y in b[2]}
        return members, edges, parts[0][2], parts[-1][3]

    def emit(n: TreeNode, parent: str | None, once: bool = True) -> None:
        once = once and n.operator != "loop"
        if n.operator in ("seq", "and"):
            members, edges, _, _ = order_members(n)
            if follows is not None and once:
                edges = refined_order(members, edges, follows)
            nodes.append((n.node_id, parent, "partial_order", None))
            for m in members:
                emit(m, n.node_id, once)
            orders.extend((n.node_id, a, b) for a, b in sorted(edges))
        else:
            nodes.append((n.node_id, parent, n.operator, n.label))
            for c in n.children:
                emit(c, n.node_id, once)

    emit(root, None)
    return nodes, orders
