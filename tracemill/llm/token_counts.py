"""Token counts under a unigram vocabulary, without making the tokens.

Of all ways to split a word into pieces of the vocabulary the tokenizer takes the one with the best total
score. An Aho-Corasick automaton lists the pieces that end at each character, and dynamic programming carries
the best score there with the number of pieces that gave it. Words repeat, so each is counted once in a while.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tracemill.llm.blocks import text_blocks
from tracemill.llm.frames import map_columns

#: The mark that stands for a space and begins each word.
MARK = "▁"

#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0

#: Characters of the words whose counts a task remembers. Longer words than ``REPEATING`` rarely come again.
REMEMBERED, REPEATING = 4_000_000, 100


def zipf_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """Pieces and scores from a SentencePiece model file; the unknown piece comes first.

    A model of merges has ranks, not probabilities, so piece number ``r`` scores ``-log(r)``, as Zipf's law
    has it. Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    return [(model.id_to_piece(model.unk_id()), 0.0), *((model.id_to_piece(i), -math.log(r)) for r, i in enumerate(plain, 1))]


class UnigramCounter:
    """Counts the tokens of words as a unigram tokenizer with this vocabulary splits them."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._longest = max((len(piece) for piece, _ in vocabulary), default=1)
        self._known: dict[str, int] = {}
        self._held = 0

    def tokens(self, word: str) -> int:
        """Pieces of one word; unknown characters in a row are one token.

        Of equally good splits the one whose last piece is longest wins: a later, shorter piece must
        score more, not as much. Only the places that a piece can reach back to are kept, so a text without
        spaces, which is one word, takes no more memory than a short one.
        """
        width = min(len(word), self._longest) + 1
        best, count = [0.0] * width, [0] * width
        unknown = False
        matches = self._pieces.iter(word)
        last, piece = next(matches, (-1, None))
        for i, character in enumerate(word):
            ending = []
            while last == i:
                ending.append(piece)
                last, piece = next(matches, (-1, None))
            top, n, outside = None, 0, False
            for length, score in sorted(ending, reverse=True):
                start = (i + 1 - length) % width
                total = score + best[start]
                if top is None or total > top:
                    top, n = total, count[start] + 1
            if character not in self._single:
                total = self._unknown + best[i % width]
                if top is None or total > top:
                    top, n, outside = total, count[i % width] + (not unknown), True
            best[(i + 1) % width], count[(i + 1) % width], unknown = top, n, outside
        return count[len(word) % width]

    def counts(self, words: list[str]) -> list[int]:
        known, found = self._known, []
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.tokens(word)
                if len(word) <= REPEATING:
                    if self._held > REMEMBERED:
                        known.clear()
                        self._held = 0
                    known[word] = n
                    self._held += len(word)
            found.append(n)
        return found


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text") -> DataFrame:
    """Add ``n_tokens``. Spaces begin words, and so does the start of a text; null and empty texts have none."""

    def count(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        counter = _counter(vocabulary)
        for start in range(0, len(column), 1000):
            part = pc.replace_substring(column.slice(start, 1000).fill_null(""), " ", MARK)
            begun = pc.or_(pc.starts_with(part, MARK), pc.equal(pc.binary_length(part), 0))
            part = pc.binary_join_element_wise(pc.if_else(begun, "", MARK), part, "")
            for rows, data, at in text_blocks(part):
                totals = np.zeros(len(at) - 1, np.int64)
                if len(data):
                    a, b, c = MARK.encode()
                    starts = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
                    edges = np.append(starts, len(data)).astype(np.int64)
                    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
                    n = np.array(counter.counts(words.dictionary.to_pylist()))[words.indices.to_numpy(zero_copy_only=False)]
                    totals = np.diff(np.append(0, np.cumsum(n))[np.searchsorted(starts, at)])
                yield slice(rows.start + start, rows.stop + start), [pa.array(totals)]

    return map_columns(docs, [text], {"n_tokens": T.LongType()}, count)


_counters: dict[int, UnigramCounter] = {}


def _counter(vocabulary: list[tuple[str, float]]) -> UnigramCounter:
    key = hash(tuple(vocabulary))
    if key not in _counters:
        _counters.clear()
        _counters[key] = UnigramCounter(vocabulary)
    return _counters[key]
