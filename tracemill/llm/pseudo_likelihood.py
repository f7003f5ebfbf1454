"""Scores of documents under a small masked language model.

Tokens are pieces of words, eight bytes at most, each known by a 16-bit hash; so letters of every script count. A
window network predicts each token from the four on either side, one hexadecimal digit of its hash after the other,
given those before it. The sum of the logarithms of these conditional probabilities is the document's
pseudo-likelihood.

Every partition trains the network on its own texts. After each pass Spark averages the weights, so the steps grow
with the corpus and what the driver gets does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.llm.blocks import mix, text_blocks
from tracemill.llm.frames import map_columns
from tracemill.session import ship_package

#: Tokens on either side from which the middle one is predicted.
SIDE = 4

#: Bytes of a token at most; longer words are cut.
PIECE = 8

#: The token of the places before and after a text.
OUTSIDE = 1 << 16

#: Times that the weights are averaged. Each pass takes its share of the texts, so all train the network once.
PASSES = 5

BATCH = 2048

#: Least steps on a block of texts: small corpora are gone through repeatedly.
LEAST_STEPS = 64

#: Weights are summed as whole numbers of this fraction, so that the order of the partitions does not matter.
_FRACTION = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a block of texts, and the offsets of each text's tokens."""
    place = np.arange(len(data))
    blank = _SPACE[data]
    first = np.append(True, blank[:-1])[: len(data)]
    first[at[:-1][at[:-1] < len(data)]] = True
    ends = np.flatnonzero(first | blank)  # a word ends where blanks or another word begin
    first &= ~blank
    inside = place - np.maximum.accumulate(np.where(first, place, 0))
    starts = np.flatnonzero(~blank & (inside % PIECE == 0))
    size = np.minimum(np.append(ends, len(data))[np.searchsorted(ends, starts, "right")] - starts, PIECE)
    padded = np.append(data, np.zeros(PIECE, np.uint8))
    words = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, PIECE), (1, 1))[starts].copy().view(np.uint64).ravel()
    words &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * (PIECE - size)).astype(np.uint64)
    return (mix(words + np.uint64(1)) >> np.uint64(48)).astype(np.int64), np.searchsorted(starts, at)


def spaced(token: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens with ``SIDE`` places outside before, between and after the texts, and where each token is now."""
    sizes = np.diff(at)
    place = np.arange(len(token)) + SIDE * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    line = np.full(len(token) + SIDE * (len(sizes) + 1), OUTSIDE, np.int64)
    line[place] = token
    return line, place


#: Where the priors of each digit begin, and the bits of the hash behind the digits before it.
_PRIORS, _BITS = np.array([0, 1, 17, 273]), np.array([16, 12, 8, 4])


def _runs(of: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, of[1:] != of[:-1]))


class WindowNetwork:
    """Token embeddings, weighted by their place in the window, a hidden layer, and a distribution for each digit.

    A digit's distribution adds what the layer says to a prior for each beginning of the hash.
    """

    def __init__(self, hidden: int = 16, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        # embeddings are shared by tokens that agree in the first 12 bits; the last row is that of the places outside
        shapes = {"table": (4097, hidden), "place": (2 * SIDE, hidden), "bias": (hidden,), "outer": (hidden, 64), "prior": (1 + 16 + 256 + 4096, 16)}
        self.weights = {k: (np.zeros(s) if k in ("bias", "prior") else draw.normal(0, 0.3, s)).astype(np.float32) for k, s in shapes.items()}
        self._square = {k: np.full_like(v, 1e-8) for k, v in self.weights.items()}

    def _forward(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of a line of tokens embeddings, and of all but ``SIDE`` on either end hidden layers and probabilities."""
        w, n = self.weights, len(line) - 2 * SIDE
        near = w["table"].take(line >> 4, axis=0)
        x = np.tile(w["bias"], (n, 1))
        for i, start in enumerate((*range(SIDE), *range(SIDE + 1, 2 * SIDE + 1))):
            x += w["place"][i] * near[start : start + n]
        hidden = np.tanh(x)
        z = (hidden @ w["outer"]).reshape(n, 4, 16)
        own = line[SIDE : SIDE + n] & (OUTSIDE - 1)
        z += w["prior"].take((own[:, None] >> _BITS) + _PRIORS, axis=0)
        np.exp(np.minimum(z, 60, out=z), out=z)
        z /= np.einsum("ijk->ij", z)[:, :, None]
        return near, hidden, z

    @staticmethod
    def _digits(line: np.ndarray) -> np.ndarray:
        """Places of the tokens' digits among the probabilities, one row for each token."""
        n = len(line) - 2 * SIDE
        digits = line[SIDE : SIDE + n, None] >> np.array([12, 8, 4, 0]) & 15
        return digits + 16 * np.arange(4) + 64 * np.arange(n)[:, None]

    def log_probability(self, line: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each token of a line, given those around it; zero outside of texts."""
        found = np.zeros(len(line))
        for i in range(SIDE, len(line) - SIDE, BATCH):
            part = line[i - SIDE : i + BATCH + SIDE]
            chance = self._forward(part)[2].ravel()[self._digits(part)]
            found[i : i + len(chance)] = np.log(np.maximum(chance, 1e-9).prod(axis=1))
        return np.where(line == OUTSIDE, 0.0, found)

    def gradient(self, line: np.ndarray) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Derivatives of the summed negative log-probability, and the rows that they belong to."""
        w, n = self.weights, len(line) - 2 * SIDE
        near, hidden, out = self._forward(line)
        out.ravel()[self._digits(line)] -= 1
        out[line[SIDE : SIDE + n] == OUTSIDE] = 0
        flat = out.reshape(n, 64)
        below = flat @ w["outer"].T * (1 - hidden * hidden)
        place, back = np.zeros_like(w["place"]), np.zeros_like(near)
        for i, start in enumerate((*range(SIDE), *range(SIDE + 1, 2 * SIDE + 1))):
            place[i] = np.einsum("ij,ij->j", below, near[start : start + n])
            back[start : start + n] += w["place"][i] * below
        order = np.argsort((line >> 4).astype(np.int16), kind="stable")  # small numbers are sorted by their digits
        of = line[order] >> 4
        first = _runs(of)
        table = of[first], np.add.reduceat(back.take(order, axis=0), first, axis=0)
        own = line[SIDE : SIDE + n] & (OUTSIDE - 1)
        order = order[(order >= SIDE) & (order < SIDE + n)] - SIDE
        order = np.concatenate([order[own[order] < 16], order[own[order] >= 16]])  # places outside count as token 0
        rows, sums = [], []
        own, out = own[order], out.take(order, axis=0)
        for i, start in enumerate(_PRIORS):
            of = own >> _BITS[i]
            first = _runs(of)
            rows.append(start + of[first])
            sums.append(np.add.reduceat(out[:, i], first, axis=0))
        every = slice(None)
        return {"table": table, "place": (every, place), "bias": (every, below.sum(axis=0)), "outer": (every, hidden.T @ flat), "prior": (np.concatenate(rows), np.concatenate(sums))}

    def step(self, line: np.ndarray, rate: float) -> None:
        """One step of Adagrad; rows that the line doesn't touch stay as they are."""
        for k, (rows, g) in self.gradient(line).items():
            square = self._square[k][rows] + g * g
            self._square[k][rows] = square
            self.weights[k][rows] -= rate * g / np.sqrt(square)


def _train_pass(docs: DataFrame, weights: dict[str, np.ndarray], number: int, text: str) -> dict[str, np.ndarray]:
    """The mean of the weights that the partitions reach from the given ones, by their numbers of tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork(), 0
        network.weights = {k: v.copy() for k, v in weights.items()}
        for batch in batches:
            share = pa.array(np.arange(number, batch.num_rows, PASSES))
            for _, data, at in text_blocks(batch.column(0).take(share)):
                line, _ = spaced(*tokens(data, at))
                starts = np.arange(0, len(line) - 2 * SIDE, BATCH)
                seen += len(line) - SIDE * len(at)
                if len(line) > SIDE * len(at):
                    for start in np.resize(starts, max(len(starts), LEAST_STEPS)):
                        network.step(line[start : start + BATCH + 2 * SIDE], 0.1 / 2**number)
        if seen:
            flat = np.concatenate([v.ravel() for v in network.weights.values()] + [np.ones(1)]).astype(np.float64)
            total = np.rint(flat * _FRACTION).astype(np.int64) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total // _FRACTION), pa.array(total % _FRACTION)], names=["place", "whole", "part"])

    parts = docs.select(text).mapInArrow(learn, "place int, whole long, part long")
    sums = parts.groupBy("place").agg(F.sum("whole").alias("whole"), F.sum("part").alias("part")).toArrow()
    if not len(sums):
        return weights
    total = np.zeros(len(sums))
    total[sums["place"].to_numpy()] = sums["whole"].to_numpy() + sums["part"].to_numpy() / _FRACTION
    mean = (total[:-1] / total[-1]).astype(np.float32)
    ends = np.cumsum([v.size for v in weights.values()])
    return {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), np.split(mean, ends[:-1]), strict=True)}


def train_network(docs: DataFrame, text: str = "text") -> WindowNetwork:
    """A network trained on the tokens of all documents."""
    ship_package(docs.sparkSession)
    network = WindowNetwork()
    for number in range(PASSES):
        network.weights = _train_pass(docs, network.weights, number, text)
    return network


def score_documents(docs: DataFrame, network: WindowNetwork, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (the sum over all tokens) and ``score`` (the mean).

    Null, empty and blank texts have no tokens, log-likelihood 0 and no score.
    """

    def score(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows, data, at in text_blocks(column):
            token, at = tokens(data, at)
            line, place = spaced(token, at)
            total = np.diff(np.append(0.0, np.cumsum(network.log_probability(line)[place]))[at])
            size = np.diff(at)
            mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
            yield rows, [pa.array(size), pa.array(np.where(size > 0, total, 0.0)), mean]

    return map_columns(docs, [text], {"n_tokens": T.LongType(), "log_likelihood": T.DoubleType(), "score": T.DoubleType()}, score)
