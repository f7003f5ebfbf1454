"""Lower bound of the cost to finish an alignment, from the marking equation of a Petri net.

Whatever order its transitions fire in, the tokens they take and put must add up to the final marking, and each
event left must pair with a transition of its label or cost one. The cheapest fractional solution of these
equations is a bound for every order. Only the right side differs between states of a search, so a dual simplex
goes on from the last state's basis, mostly without a single exchange.
"""

from __future__ import annotations

import numpy as np

from tracemill.sources.nets import PetriNet

_SLACK = 1e-7


class MarkingBound:
    """Bounds for one trace on one net; labels that the net lacks count one each."""

    def __init__(self, net: PetriNet, trace: list[str]) -> None:
        self._final = np.array(net.final, float)
        labels = {a: i for i, a in enumerate(sorted(set(trace) & set(net.by_label)))}
        places, steps = len(net.final), len(net.transitions)
        change = np.zeros((places, steps))
        for t in range(steps):
            for p in net.pre[t]:
                change[p, t] -= 1
            for p in net.post[t]:
                change[p, t] += 1
        paired = [t for t, (_, label) in enumerate(net.transitions) if label in labels]
        rows = places + len(labels)
        # columns: model moves, moves that pair with an event, moves of events alone, and one helper a row
        self._table = np.zeros((rows, steps + len(paired) + len(labels) + rows))
        self._table[:places, :steps] = change
        self._table[:places, steps : steps + len(paired)] = change[:, paired]
        for i, t in enumerate(paired, steps):
            self._table[places + labels[net.transitions[t][1]], i] = 1
        for i in range(len(labels)):
            self._table[places + i, steps + len(paired) + i] = 1
        self._free = self._table.shape[1] - rows
        self._table[:, self._free :] = np.eye(rows)
        cost = [float(label is not None) for _, label in net.transitions] + [0.0] * len(paired) + [1.0] * len(labels)
        self._cost = np.array(cost + [0.0] * rows)
        self._reduced = self._cost.copy()
        self._basis = np.arange(self._free, self._free + rows)
        # events left behind each position, by label, and those that no transition has
        self._left = np.zeros((len(trace) + 1, len(labels)))
        self._unknown = np.zeros(len(trace) + 1, int)
        for i in range(len(trace) - 1, -1, -1):
            self._left[i], self._unknown[i] = self._left[i + 1], self._unknown[i + 1]
            if trace[i] in labels:
                self._left[i, labels[trace[i]]] += 1
            else:
                self._unknown[i] += 1

    def __call__(self, position: int, marking: tuple[int, ...]) -> int | None:
        """Least cost from here to the end, or None if the final marking cannot be reached."""
        right = np.concatenate([self._final - marking, self._left[position]])
        value = self._table[:, self._free :] @ right
        for _ in range(20 * len(value)):
            off = np.where(self._basis >= self._free, np.abs(value), -value)  # helpers must be zero
            row = int(off.argmax())
            if off[row] <= _SLACK:
                break
            line = self._table[row, : self._free] * (1 if value[row] > 0 else -1)
            able = np.flatnonzero(line > _SLACK)
            if not len(able):
                return None
            column = able[(np.maximum(self._reduced[able], 0) / line[able]).argmin()]
            self._exchange(row, column)
            value = self._table[:, self._free :] @ right
        # each basis on the way gives a bound, also one that is not the best
        return int(np.ceil(self._cost[self._basis] @ value - 1e-5)) + int(self._unknown[position])

    def _exchange(self, row: int, column: int) -> None:
        table = self._table
        table[row] /= table[row, column]
        factor = table[:, column].copy()
        factor[row] = 0
        table -= factor[:, None] * table[row]
        self._reduced -= self._reduced[column] * table[row]
        self._basis[row] = column
