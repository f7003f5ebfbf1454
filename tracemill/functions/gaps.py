"""Moments of the time between every two events of a case, in one pass over its events.

All earlier events of an activity count through three running sums: their number, times and squared times. So the
work is events times activities, not pairs of events, and a task holds a few rows and sums at a time, however long
a case is. Sums of squared microseconds do not fit 64 bits; they are kept modulo 2^64 and as an estimate, which
together give the exact value. Equal gaps therefore have a spread of exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Events times activities that are looked at together.
CELLS = 1 << 20

_WRAP = 2.0**64


def _exact(residue: np.ndarray, estimate: np.ndarray) -> np.ndarray:
    """The whole number that is ``residue`` modulo 2^64 and next to the estimate."""
    return residue + _WRAP * np.rint((estimate - residue) / _WRAP)


class GapMoments:
    """Sums over the gaps between earlier events of activity ``a`` and later events of activity ``b``.

    ``pilot`` holds the first gap seen of each pair; ``first`` and ``second`` sum the differences from it and their
    squares.
    """

    def __init__(self) -> None:
        self.names: dict[str, int] = {}
        self.n = self.pilot = self.first = self.second = np.zeros((0, 0), np.longdouble)
        self._case: str | None = None
        self._start = 0
        self._before = [np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.longdouble, np.longdouble)]

    def _grow(self, activities: list[str]) -> np.ndarray:
        number = np.array([self.names.setdefault(a, len(self.names)) for a in activities], np.int64)
        more = len(self.names) - len(self.n)
        if more:
            self.n, self.first, self.second = (np.pad(x, (0, more)) for x in (self.n, self.first, self.second))
            self.pilot = np.pad(self.pilot, (0, more), constant_values=np.nan)
            self._before = [np.pad(x, (0, more)) for x in self._before]
        return number

    def add(self, cases: pa.Array, activities: pa.Array, times: np.ndarray) -> None:
        """Take the next events, sorted by case and, within it, by order; ``times`` are microseconds."""
        labels = activities.dictionary_encode()
        activity = self._grow(labels.dictionary.to_pylist())[labels.indices.to_numpy()]
        case = cases.dictionary_encode()
        names, case = case.dictionary, case.indices.to_numpy()
        step = max(1, CELLS // len(self.names))
        for i in range(0, len(times), step):
            self._add(names, case[i : i + step], activity[i : i + step], times[i : i + step])

    def _add(self, names: pa.Array, case: np.ndarray, activity: np.ndarray, times: np.ndarray) -> None:
        rows, width = len(times), len(self.names)
        head = np.append(True, case[1:] != case[:-1])
        heads = np.flatnonzero(head)
        start = times[heads]
        goes_on = names[case[0]].as_py() == self._case
        if goes_on:
            start[0] = self._start
        of = np.cumsum(head) - 1
        t = times - start[of]
        own = np.zeros((rows, width), np.int64)
        own[np.arange(rows), activity] = 1
        near = t.astype(np.longdouble)
        columns = [own] + [own * x[:, None] for x in (t, t * t, near, near * near)]
        before = []
        for column, old in zip(columns, self._before, strict=True):
            running = np.cumsum(column, axis=0) - column
            base = running[heads]
            if goes_on:
                base[0] -= old
            before.append(running - base[of])
        last = names[case[-1]].as_py()
        self._case, self._start = last, int(start[-1])
        self._before = [b[-1] + c[-1] for b, c in zip(before, columns, strict=True)]

        row, earlier = np.nonzero(before[0])
        n, total, squares, near_total, near_squares = (b[row, earlier] for b in before)
        later, at = activity[row], t[row]
        pair = earlier * width + later
        new = np.isnan(self.pilot.ravel()[pair])
        if new.any():
            found, where = np.unique(pair[new], return_index=True)
            self.pilot.ravel()[found] = np.rint(at[new][where] - near_total[new][where] / n[new][where])
        u = at - self.pilot.ravel()[pair].astype(np.int64)
        near = u.astype(np.longdouble)
        first = _exact(n * u - total, n * near - near_total)
        second = _exact(n * (u * u) - 2 * u * total + squares, n * near * near - 2 * near * near_total + near_squares)
        for sums, value in ((self.n, n), (self.first, first), (self.second, second)):
            sums += np.bincount(pair, value.astype(np.float64), width * width).reshape(width, width)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """``(source, target, n, mean, squares)`` in seconds; ``squares`` are those of the differences from the mean."""
        source, target = np.nonzero(self.n)
        if len(source):
            n, pilot, first, second = (x[source, target] for x in (self.n, self.pilot, self.first, self.second))
            names = pa.array(list(self.names), pa.string())
            numbers = [n.astype(np.int64), ((pilot + first / n) / 1e6).astype(np.float64), (np.maximum(second - first * first / n, 0) / 1e12).astype(np.float64)]
            yield pa.RecordBatch.from_arrays([names.take(pa.array(source)), names.take(pa.array(target)), *map(pa.array, numbers)], names=["source", "target", "n", "mean", "squares"])


def gap_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moments of one partition of ``(case, activity, microseconds)`` rows."""
    moments = GapMoments()
    for batch in batches:
        if batch.num_rows:
            moments.add(batch.column(0), batch.column(1), batch.column(2).to_numpy())
    yield from moments.rows()
