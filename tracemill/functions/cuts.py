"""Cut detection of the inductive miner on one sublog's directly-follows graph.

The inputs are aggregates of a sublog (activity counts, directly-follows
counts, start and end counts), so their size is bounded by the activity
alphabet, never by the log. Spark computes them for all open tree nodes at
once; this module decides, per node, how its sublog splits:

* ``xor``  - connected components of the undirected graph;
* ``seq``  - strongly connected components, merged until they form a chain;
* ``and``  - components of the "not both directions" graph, each holding a
  start and an end activity;
* ``loop`` - start and end activities form the body; components that are
  entered only from every end activity and leave only to every start
  activity are the redo part.

When no cut exists and ``noise`` > 0, edges weaker than ``noise`` times the
strongest edge leaving their source are ignored and the cuts are tried again
(infrequent-behaviour variant). Then the fall-throughs apply, the first that fits:

* an activity that occurs once in every trace runs in parallel with the rest;
* an activity runs in parallel with the rest if the others have a cut without it
  (:func:`decide_stuck`, which needs the graphs without each activity);
* the whole sublog is a loop without a redo part, cut where an end activity is
  followed by a start activity, or else before each start activity;
* the flower model accepts any sequence.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class NodeStats:
    """Aggregates of one sublog."""

    n_traces: int = 0
    n_empty: int = 0
    occurrences: dict[str, int] = field(default_factory=dict)
    containing: dict[str, int] = field(default_factory=dict)
    once: dict[str, int] = field(default_factory=dict)
    edges: dict[tuple[str, str], int] = field(default_factory=dict)
    starts: dict[str, int] = field(default_factory=dict)
    ends: dict[str, int] = field(default_factory=dict)

    @property
    def activities(self) -> list[str]:
        return sorted(self.occurrences)


@dataclass
class Decision:
    """How a node is resolved.

    ``operator`` is one of tau, activity, xor, seq, and, loop. ``mode`` says how
    the sublog is split among the children: ``project`` (each child keeps the
    events of its part), ``xor`` (each trace goes whole to the part holding most
    of its events), ``loop`` (runs of body and redo events), ``skip`` (child 0 is
    silent, child 1 holds the non-empty traces and is decided next), ``restart`` (child 0 gets the runs
    between restarts, and ``parts`` are the activities that only start a run, only
    end one, and do both), ``stuck`` (see :func:`decide_stuck`) or ``none`` (no open children).
    ``parts`` lists, per child, its activities; ``terminal`` holds fixed subtree
    rows ``(relative_path, operator, label)`` decided without a sublog.
    """

    operator: str
    mode: str = "none"
    label: str | None = None
    parts: list[list[str]] = field(default_factory=list)
    terminal: list[tuple[str, str, str | None]] = field(default_factory=list)


def _components(nodes: list[str], adj: dict[str, set[str]]) -> list[list[str]]:
    seen: set[str] = set()
    out = []
    for n in nodes:
        if n in seen:
            continue
        stack, comp = [n], []
        seen.add(n)
        while stack:
            x = stack.pop()
            comp.append(x)
            for y in adj.get(x, ()):
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        out.append(sorted(comp))
    return sorted(out, key=lambda c: c[0])


def _undirected(acts: list[str], edges) -> dict[str, set[str]]:
    adj: dict[str, set[str]] = {a: set() for a in acts}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def _reach(acts: list[str], edges) -> dict[str, set[str]]:
    """Activities reachable by one or more steps from each activity."""
    succ: dict[str, set[str]] = {a: set() for a in acts}
    for a, b in edges:
        succ[a].add(b)
    out = {}
    for a in acts:
        seen: set[str] = set()
        stack = list(succ[a])
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(succ[x])
        out[a] = seen
    return out


def xor_cut(acts, edges) -> list[list[str]] | None:
    comps = _components(acts, _undirected(acts, edges))
    return comps if len(comps) > 1 else None


def seq_cut(acts, edges) -> list[list[str]] | None:
    reach = _reach(acts, edges)
    # strongly connected components: mutual reachability
    groups: list[set[str]] = []
    placed: set[str] = set()
    for a in acts:
        if a in placed:
            continue
        g = {a} | {b for b in reach[a] if a in reach[b]}
        placed |= g
        groups.append(g)

    def before(g: set[str], h: set[str]) -> bool:
        return all(h <= reach[x] for x in g) and not any(reach[y] & g for y in h)

    changed = True
    while changed and len(groups) > 1:
        changed = False
        for i in range(len(groups)):
            for j in range(i + 1, len(groups)):
                if not before(groups[i], groups[j]) and not before(groups[j], groups[i]):
                    groups[i] = groups[i] | groups[j]
                    del groups[j]
                    changed = True
                    break
            if changed:
                break
    if len(groups) < 2:
        return None
    ordered = sorted(groups, key=lambda g: sum(1 for h in groups if h is not g and before(h, g)))
    return [sorted(g) for g in ordered]


def and_cut(acts, edges, starts, ends) -> list[list[str]] | None:
    es = set(edges)
    adj: dict[str, set[str]] = {a: set() for a in acts}
    for i, a in enumerate(acts):
        for b in acts[i + 1:]:
            if not ((a, b) in es and (b, a) in es):
                adj[a].add(b)
                adj[b].add(a)
    comps = _components(acts, adj)
    if len(comps) < 2:
        return None
    good = [c for c in comps if set(c) & set(starts) and set(c) & set(ends)]
    bad = [c for c in comps if c not in good]
    if len(good) < 2:
        return None
    if bad:
        good[0] = sorted(set(good[0]).union(*map(set, bad)))
    return sorted(good, key=lambda c: c[0])


def loop_cut(acts, edges, starts, ends) -> list[list[str]] | None:
    start_set, end_set = set(starts), set(ends)
    body = start_set | end_set
    rest = [a for a in acts if a not in body]
    if not rest:
        return None
    inner = [(a, b) for a, b in edges if a in rest and b in rest]
    comps = _components(rest, _undirected(rest, inner))
    redo: set[str] = set()
    for comp in comps:
        c = set(comp)
        into = {a for a, b in edges if b in c and a not in c}
        outof = {b for a, b in edges if a in c and b not in c}
        # a redo part is entered from every end activity and only from them,
        # and leaves to every start activity and only to them
        is_body = into != end_set or outof != start_set
        if is_body:
            body |= c
        else:
            redo |= c
    if not redo:
        return None
    return [sorted(body), sorted(redo)]


def _filtered(st: NodeStats, noise: float):
    strongest: dict[str, int] = {}
    for (a, _), n in st.edges.items():
        strongest[a] = max(strongest.get(a, 0), n)
    edges = {e: n for e, n in st.edges.items() if n >= noise * strongest[e[0]]}
    top_s = max(st.starts.values(), default=0)
    top_e = max(st.ends.values(), default=0)
    starts = {a: n for a, n in st.starts.items() if n >= noise * top_s}
    ends = {a: n for a, n in st.ends.items() if n >= noise * top_e}
    return edges, starts, ends


def _find_cut(acts, edges, starts, ends) -> tuple[str, list[list[str]]] | None:
    for name, cut in (
        ("xor", lambda: xor_cut(acts, edges)),
        ("seq", lambda: seq_cut(acts, edges)),
        ("and", lambda: and_cut(acts, edges, starts, ends)),
        ("loop", lambda: loop_cut(acts, edges, starts, ends)),
    ):
        parts = cut()
        if parts:
            return name, parts
    return None


def flower(acts: list[str]) -> Decision:
    """loop(tau, xor(a1, ..., an)): accepts every sequence over the activities."""
    if len(acts) == 1:
        return Decision("loop", terminal=[("0", "activity", acts[0]), ("1", "tau", None)])
    terminal = [("0", "tau", None), ("1", "xor", None)]
    terminal += [(f"1.{i}", "activity", a) for i, a in enumerate(acts)]
    return Decision("loop", terminal=terminal)


def decide(st: NodeStats, noise: float = 0.0) -> Decision:
    """Resolve one open node of the process tree from its sublog aggregates."""
    total = st.n_traces + st.n_empty
    acts = st.activities
    if not acts:
        return Decision("tau")
    if st.n_empty and st.n_empty >= noise * total:
        return Decision("xor", mode="skip", parts=[[], acts], terminal=[("0", "tau", None)])
    if len(acts) == 1:
        a = acts[0]
        if st.once.get(a, 0) >= (1.0 - noise) * st.n_traces:
            return Decision("activity", label=a)
        return Decision("loop", terminal=[("0", "activity", a), ("1", "tau", None)])
    edges, starts, ends = dict(st.edges), dict(st.starts), dict(st.ends)
    found = _find_cut(acts, edges, starts, ends)
    if found is None and noise > 0:
        edges, starts, ends = _filtered(st, noise)
        found = _find_cut(acts, edges, starts, ends)
    if found is not None:
        op, parts = found
        mode = {"xor": "xor", "seq": "project", "and": "project", "loop": "loop"}[op]
        return Decision(op, mode=mode, parts=parts)
    for a in acts:
        if st.once.get(a, 0) == st.n_traces:
            return Decision("and", mode="project", parts=[[a], [b for b in acts if b != a]])
    return Decision("stuck", mode="stuck")


def decide_stuck(st: NodeStats, without: dict[str, NodeStats], noise: float = 0.0) -> Decision:
    """Resolve a node that has no cut, given its graph without each of its activities."""
    acts = sorted(set(st.starts) | set(st.ends) | {a for edge in st.edges for a in edge})
    for a in acts:
        rest = [b for b in acts if b != a]
        graph = without[a]
        found = _find_cut(rest, graph.edges, graph.starts, graph.ends)
        if found is None and noise > 0:
            found = _find_cut(rest, *_filtered(graph, noise))
        if found is not None:
            return Decision("and", mode="project", parts=[[a], rest])
    _, starts, ends = _filtered(st, noise)
    for last in (set(ends), set(acts)):
        if any(a in last and b in starts for a, b in st.edges):
            parts = [sorted(set(starts) - last), sorted(last - set(starts)), sorted(last & set(starts))]
            return Decision("loop", mode="restart", parts=parts, terminal=[("1", "tau", None)])
    return flower(acts)


def _dfg_stats(acts: set[str], edges: dict, starts: dict, ends: dict) -> NodeStats:
    st = NodeStats(n_traces=sum(starts.values()) or 1)
    for a in acts:
        st.occurrences[a] = 1
    st.edges = {e: n for e, n in edges.items() if e[0] in acts and e[1] in acts}
    st.starts = {a: n for a, n in starts.items() if a in acts}
    st.ends = {a: n for a, n in ends.items() if a in acts}
    return st


def tree_from_dfg(
    edges: dict[tuple[str, str], int], starts: dict[str, int], ends: dict[str, int], max_nodes: int = 100_000
) -> list[tuple[str, str, str | None]]:
    """Process tree mined from a directly-follows graph alone (no traces).

    Each cut splits the graph itself: a part keeps its inner edges, and its start
    and end activities are those entered from, or left to, other parts (or the
    whole graph's starts and ends). A sequence part that some edge or boundary
    bypasses becomes optional. Returns ``(node_id, operator, label)`` rows.
    """
    rows: list[tuple[str, str, str | None]] = []
    acts = set(starts) | set(ends) | {a for e in edges for a in e}

    def add(node_id: str, op: str, label: str | None = None) -> None:
        rows.append((node_id, op, label))
        if len(rows) > max_nodes:
            raise ValueError("process tree too large")

    def mine(node_id: str, part: set[str], st_: dict, en_: dict) -> None:
        if not part:
            add(node_id, "tau")
            return
        st = _dfg_stats(part, edges, st_, en_)
        if len(part) == 1:
            a = next(iter(part))
            if (a, a) in st.edges:
                add(node_id, "loop")
                add(f"{node_id}.0", "activity", a)
                add(f"{node_id}.1", "tau")
            else:
                add(node_id, "activity", a)
            return
        found = _find_cut(st.activities, st.edges, st.starts, st.ends)
        if found is None:
            d = flower(st.activities)
            add(node_id, d.operator)
            for rel, op, label in d.terminal:
                add(f"{node_id}.{rel}", op, label)
            return
        op, parts = found
        add(node_id, op)
        sets = [set(p) for p in parts]
        inner = st.edges
        for i, p in enumerate(sets):
            into = {b: n for (a, b), n in inner.items() if b in p and a not in p}
            outof = {a: n for (a, b), n in inner.items() if a in p and b not in p}
            s = {a: n for a, n in st.starts.items() if a in p}
            e = {a: n for a, n in st.ends.items() if a in p}
            if op in ("seq", "loop"):
                for a, n in into.items():
                    s[a] = s.get(a, 0) + n
                for a, n in outof.items():
                    e[a] = e.get(a, 0) + n
            child = f"{node_id}.{i}"
            if op == "seq" and _skippable(i, sets, inner, st.starts, st.ends):
                add(child, "xor")
                add(f"{child}.0", "tau")
                mine(f"{child}.1", p, s, e)
            else:
                mine(child, p, s, e)

    mine("0", acts, dict(starts), dict(ends))
    return rows


def _skippable(i: int, sets: list[set[str]], edges: dict, starts: dict, ends: dict) -> bool:
    """Whether a sequence part can be bypassed: an edge, a start or an end jumps over it."""
    where = {a: k for k, p in enumerate(sets) for a in p}
    if any(where[a] > i for a in starts if a in where):
        return True
    if any(where[a] < i for a in ends if a in where):
        return True
    return any(where[a] < i < where[b] for a, b in edges)
