"""Arrow text columns as flat byte arrays, in blocks of bounded size, and hashes of their substrings.

Every operator that scans whole texts works on these blocks: the bytes of many texts behind one another,
with the offset at which each text starts. Memory follows the block, not the batch Spark sends; only a
single text longer than the limit makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MASK = (1 << 64) - 1


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values and the offsets of each (one more than there are values); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    _, offsets, data = column.buffers()
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split a text column into ``(rows, bytes, offsets)`` blocks of at most ``limit`` bytes each, one text at least."""
    data, at = flat_bytes(column)
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield slice(first, last), data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class PrefixHash:
    """Polynomial hashes of any substring from prefix sums, modulo 2^64.

    Equal substrings have equal hashes wherever they stand. The factors of each position are kept
    between blocks, so a block costs one table lookup, one product and one running sum.
    """

    def __init__(self, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self._byte = draw.integers(1, _MASK, 256, np.uint64) | np.uint64(1)
        self._base = int(draw.integers(1, _MASK, dtype=np.uint64)) & ~7 | 5
        self._up = self._down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            n += n >> 3
            for name, factor in (("_up", self._base), ("_down", pow(self._base, -1, 1 << 64))):
                powers = np.full(n, factor, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def read(self, data: np.ndarray) -> PrefixHash:
        """Take the block whose substrings are asked for next."""
        self._grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte[data] * self._up[: len(data)], out=self._sums[1:])
        return self

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings ``[start, end)``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by their start."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all runs behind one another: ``starts[i], starts[i] + 1, ...``, ``lengths[i]`` of them."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
