"""Byte-level BPE: texts to token ids and back, over Arrow batches.

A rank file (one base64 token and its rank per line) becomes a ``tokenizers`` model. Such a model works on
characters, so each byte has a character standing for it; decoding reverses that table. Every pair of
tokens whose join is a token counts as a merge, at the rank of the join, which gives the ids that the rank
file itself defines.

Text repeats its words, and no match of the split pattern reaches over a space into the next word, so each
block is cut before such spaces, and every distinct word is encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from tracemill.llm.blocks import flat_bytes, spread, text_blocks
from tracemill.llm.frames import map_columns

BLOCK_BYTES = 1 << 22

#: Words that the library encodes in one call; it makes an object of some kilobytes for each.
WORDS_AT_ONCE = 4096

#: Lead bytes of the white-space characters outside ASCII.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself where it is printable, else one from 256 upwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteBPE:
    """The tokenizer of one rank file."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        table = byte_characters()
        written = {token: "".join(table[b] for b in token) for token in tokens}
        merges = [
            (written[token[:cut]], written[token[cut:]])
            for token in sorted(tokens, key=tokens.get)
            for cut in range(1, len(token))
            if token[:cut] in tokens and token[cut:] in tokens
        ]
        self._model = Tokenizer(models.BPE(vocab={written[t]: r for t, r in tokens.items()}, merges=merges, ignore_merges=True))
        self._model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        back = {character: byte for byte, character in table.items()}
        by_id = [b""] * (max(tokens.values(), default=-1) + 1)
        for text, i in self._model.get_vocab().items():
            by_id[i] = bytes(back[c] for c in text)
        self._bytes = pa.array(by_id, pa.large_binary())

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block behind one another, and the offsets of each text's ids."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        joins = np.ones(256, bool)  # bytes before which a space may not be cut off
        joins[0x21:] = False
        joins[0x0E:0x20] = joins[:0x09] = False
        joins[list(_WIDE_SPACE_LEADS)] = True
        cut = np.zeros(n, bool)
        cut[:-1] = (data[:-1] == 0x20) & ~joins[data[1:]]
        ends = at[1:][np.diff(at) > 0]
        cut[ends - 1] = False
        cut[ends[:-1]] = cut[0] = True
        starts = np.flatnonzero(cut)
        edges = np.append(starts, n).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        parts = [self._encode_words(words.dictionary.slice(i, WORDS_AT_ONCE)) for i in range(0, len(words.dictionary), WORDS_AT_ONCE)]
        ids, lengths = (np.concatenate(p) for p in zip(*parts, strict=True))
        word = words.indices.to_numpy(zero_copy_only=False)
        first = np.cumsum(lengths) - lengths
        sizes = lengths[word]
        tokens_before = np.append(0, np.cumsum(sizes))
        return ids[spread(first[word], sizes)], tokens_before[np.searchsorted(starts, at)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self._model.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum())), lengths

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids behind one another, and the byte offset of each id."""
        return flat_bytes(self._bytes.take(pa.array(ids)))


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> ByteBPE:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task a core
    return ByteBPE(ranks)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the character span of every token, ``token_starts`` and ``token_ends``, and ``restored``.

    A token may hold a part of a character only; its span then covers that whole character. ``restored``
    tells whether the ids decode to the text again. Null and empty texts have no tokens. Columns of
    ``docs`` with these names are replaced.
    """
    ranks = _read(ranks_path)

    def encode(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        tokenizer = _tokenizer(ranks)
        for rows, data, at in text_blocks(column):
            ids, of = tokenizer.encode(data, at)
            decoded, edges = tokenizer.decode(ids)
            wrong = np.append(0, np.cumsum(decoded != data))[at] if len(decoded) == len(data) else np.arange(len(at))
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            before = np.repeat(characters[at[:-1]], np.diff(of))
            starts, ends = characters[edges[:-1] + 1] - 1 - before, characters[edges[1:]] - before
            lists = [pa.ListArray.from_arrays(of.astype(np.int32), pa.array(x.astype(np.int32))) for x in (ids, starts, ends)]
            yield rows, [*lists, pa.array(np.diff(wrong) == 0)]

    kind = T.ArrayType(T.IntegerType())
    return map_columns(docs, [text], {"token_ids": kind, "token_starts": kind, "token_ends": kind, "restored": T.BooleanType()}, encode)


def decode_tokens(rows: DataFrame, ranks_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that a list of ids stands for.

    Bytes, as a list may begin or end inside a character; ``decode(decoded, 'UTF-8')`` gives text where
    it does not. Null and empty lists give no bytes.
    """
    ranks = _read(ranks_path)

    def decode(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        column = column.fill_null([]) if column.null_count else column
        of = np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        data, edges = _tokenizer(ranks).decode(column.flatten().to_numpy(zero_copy_only=False))
        yield slice(0, len(column)), [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(edges[of]), pa.py_buffer(data)])]

    return map_columns(rows, [token_ids], {"decoded": T.BinaryType()}, decode)


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and add ``n_tokens`` and the digests of both.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` over the
    decoded bytes. The ids stay inside the task, so only the digests travel.
    """
    ranks = _read(ranks_path)

    def digests(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        tokenizer = _tokenizer(ranks)
        for rows, data, at in text_blocks(column, BLOCK_BYTES):
            ids, of = tokenizer.encode(data, at)
            decoded, edges = tokenizer.decode(ids)
            written, cuts = ids.astype("<u4"), edges[of]
            yield rows, [
                pa.array(np.diff(of)),
                pa.array([hashlib.sha256(written[a:b]).hexdigest() for a, b in zip(of, of[1:], strict=False)], pa.string()),
                pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:], strict=False)], pa.string()),
            ]

    return map_columns(docs, [text], {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}, digests)
