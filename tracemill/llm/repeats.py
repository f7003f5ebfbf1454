"""Exact removal of repeated byte strings from a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts anywhere else, in the same text or
another. So the question is, for every start of such a string, whether the string occurs twice.

Sorting all suffixes answers it in principle, but an index of suffixes is many times larger than the text,
and passages that many texts share would meet in one place. Here neighbouring starts are judged together, by
polynomial prefix hashes, and a binary-search-like descent finds where a common extension ends:

- Starts form ranges. Each start belongs to the least hash of a short string inside its window (the anchor),
  which depends on the window's bytes alone, so equal strings have their starts in equal places of their
  ranges.
- If the whole text that a range spans occurs twice, all its strings are repeated. If the core that all its
  strings share occurs once, none is.
- Only ranges between these cases, at the edges of a repeat, are cut into smaller ranges and judged again,
  down to single starts.

Equality always takes two independent 64-bit hashes. Copies are counted before they are joined, so no passage
gathers all its occurrences in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.llm.blocks import BLOCK_BYTES, PrefixHash, flat_bytes, mix, spread, text_blocks, window_minimum
from tracemill.llm.frames import in_filter, key_filter, map_columns, packed, text_key, unpacked
from tracemill.session import Scratch, ship_package

LENGTH = 400

#: Widths of the ranges that are cut where a repeat ends.
WIDTHS = (32, 4, 1)

_POSITION = np.uint64((1 << 24) - 1)

_RANGES = "text_key binary, start int, starts int, anchor int, core long, whole long, copies long"


def _span_hashes() -> tuple[PrefixHash, PrefixHash]:
    return PrefixHash(21), PrefixHash(22)


def _record(columns: list[np.ndarray | pa.Array]) -> pa.RecordBatch:
    names = [f.split()[0] for f in _RANGES.split(", ")]
    kinds = [pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns]
    return pa.RecordBatch.from_arrays([a.cast(k) for a, k in zip(arrays, kinds, strict=True)], names=names)


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts as ``(bytes, offsets, row, first byte)``; long texts come in pieces that overlap."""
    for rows, data, at in text_blocks(column):
        if len(data) <= BLOCK_BYTES:
            yield data, at, np.arange(rows.start, rows.stop), np.zeros(len(at) - 1, np.int64)
            continue
        for first in range(0, len(data) - length + 1, BLOCK_BYTES):
            piece = data[first : first + BLOCK_BYTES + length - 1]
            yield piece, np.array([0, len(piece)]), np.array([rows.start]), np.array([first])


def _anchored_ranges(texts: DataFrame, length: int) -> DataFrame:
    """The ranges of all texts ``(text_key, text)``: all starts whose windows have the same anchor."""
    short = max(1, length // 4)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _span_hashes()
        for batch in batches:
            for data, at, row, shift in _pieces(batch.column(1), length):
                if len(data) < length:
                    continue
                grams = two.read(data).windows(short)
                least = window_minimum(grams & ~_POSITION | np.arange(len(grams), dtype=np.uint64), length - short + 1)
                anchor = (least & _POSITION).astype(np.int64)
                edge = np.zeros(len(data) + 1, bool)
                edge[at[:-1]] = True
                edge[np.maximum(at[1:] - length + 1, at[:-1])] = True  # no string starts from here to the next text
                edge = edge[: len(anchor)]
                edge[1:] |= anchor[1:] != anchor[:-1]
                edge[0] = True
                start = np.flatnonzero(edge)
                end = np.append(start[1:], len(anchor))
                of = np.searchsorted(at, start, "right") - 1
                whole = start + length <= at[of + 1]
                start, end, of = start[whole], end[whole], of[whole]
                if len(start):
                    own = shift[of] - at[of]
                    keys, whole = batch.column(0).take(pa.array(row[of])), one.read(data).of(start, end - 1 + length)
                    once = np.ones(len(start), np.int64)
                    yield _record([keys, start + own, end - start, anchor[start] + own, grams[anchor[start]], whole, once])

    return texts.mapInArrow(scan, _RANGES)


def _cut_ranges(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Cut the ranges of texts ``(text_key, text, ranges)`` into ranges of ``width`` starts, placed by their anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _span_hashes()
        for batch in batches:
            lists = batch.column(2)
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            fields = lists.flatten()
            start, starts, anchor, core, copies = (fields.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5))
            data, at = flat_bytes(batch.column(1))
            for some in np.array_split(np.arange(len(row)), -(-int((starts + length).sum()) // BLOCK_BYTES) or 1):
                if not len(some):
                    continue
                # the texts of these ranges behind one another
                sizes = starts[some] + length - 1
                text = data[spread(at[row[some]] + start[some], sizes)]
                one.read(text), two.read(text)
                moved = np.cumsum(sizes) - sizes - start[some]
                first, last = (start[some] - anchor[some]) // width, (start[some] + starts[some] - 1 - anchor[some]) // width
                of = np.repeat(np.arange(len(some)), last - first + 1)
                block = spread(first, last - first + 1)
                source = some[of]
                left = anchor[source] + block * width
                a = np.maximum(left, start[source])
                b = np.minimum(left + width, start[source] + starts[source])
                shared = two.of(left + width - 1 + moved[of], left + length + moved[of])
                inherited = mix(core[source].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + block.view(np.uint64))
                keys, whole = batch.column(0).take(pa.array(row[source])), one.of(a + moved[of], b - 1 + length + moved[of])
                yield _record([keys, a, b - a, anchor[source], mix(shared ^ inherited), whole, copies[source]])

    return texts.mapInArrow(cut, _RANGES)


def _in_filter(texts: DataFrame, keys: DataFrame, inside: bool = True) -> DataFrame:
    """Rows of ``(text_key, ..)`` whose key may be (or surely is not) among the keys."""
    bits = key_filter(keys.select(F.xxhash64("text_key").alias("key")))

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = in_filter(bits, batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64))
            yield batch.filter(pa.array(found == inside)).select(range(batch.num_columns - 1))

    return texts.withColumn("__slot", F.xxhash64("text_key")).mapInArrow(narrow, texts.schema)


def repeated_ranges(texts: DataFrame, length: int, scratch: Scratch, keep_first: bool = False) -> DataFrame:
    """Per text ``(text_key, repeats)``: lists of ``(start, starts)``, runs of starts of repeated strings."""
    ship_package(texts.sparkSession)
    ranges = scratch.store(_anchored_ranges(texts, length))
    shared = ranges.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    bits = key_filter(shared.select("core"))

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(bits, batch.column(4).to_numpy(zero_copy_only=False).view(np.uint64))))

    ranges = ranges.mapInArrow(narrow, _RANGES)
    found = None
    for width in (*(w for w in WIDTHS if w == 1 or 2 * w <= length), None):
        classes = ranges.groupBy("core", "whole").agg(
            F.sum("copies").alias("copies"), F.min(F.struct("text_key", "start", "starts", "anchor")).alias("place")
        )
        classes = scratch.store(classes)
        several = classes.where("copies > 1").select("core", "whole", F.col("place.text_key").alias("first_key"), F.col("place.start").alias("first_start"))
        repeated = ranges.join(several, ["core", "whole"])
        # ranges that stand for several have been found by what they stand for
        repeated = repeated.where("text_key != first_key or start != first_start" if keep_first else "copies = 1")
        repeated = scratch.store(repeated.select("text_key", "start", "starts").distinct())
        found = repeated if found is None else found.unionByName(repeated)
        if width is None:
            break
        # where every range has a copy, all strings are known to repeat, but not yet which of them is the first
        cores = classes.groupBy("core").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1" if keep_first else "n > 1 and least = 1")
        open_ranges = classes.join(scratch.store(cores.select("core")), "core", "left_semi").select("place.*", "core", "copies")
        listed = open_ranges.groupBy("text_key").agg(F.collect_list(F.struct("start", "starts", "anchor", "core", "copies")).alias("ranges"))
        listed = scratch.store(listed)
        once = _in_filter(texts, listed).groupBy("text_key").agg(F.first("text").alias("text"))
        ranges = scratch.store(_cut_ranges(once.join(listed, "text_key"), length, width))
    return scratch.store(found.groupBy("text_key").agg(F.collect_list(F.struct("start", "starts")).alias("repeats")))


#: Columns that the search adds, and what those of the documents with such names are called meanwhile.
ASIDE = {"text_key": "__text_key", "repeats": "__repeats"}


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", keep_first: bool = False, characters: bool = False) -> DataFrame:
    """Add ``kept``, the bytes of each text without its repeated strings, with ``n_bytes`` and ``removed``.

    ``removed`` lists the maximal runs taken out as ``(start, size)`` in bytes. All strings are judged on
    the input, so every occurrence goes, the first included. With ``keep_first`` each string stays in one
    text, the one of the smallest digest, and equal texts count as one. Null and empty texts keep nothing; texts
    shorter than ``length`` stay whole. A run may begin or end inside a character, which goes as a whole
    with ``characters``. Other columns pass unchanged; those named like an added one are replaced.
    """
    docs, text = docs.withColumnsRenamed(ASIDE), ASIDE.get(text, text)
    scratch = Scratch(docs.sparkSession, "repeats")
    keyed = docs.withColumn("text_key", text_key(text))
    repeats = repeated_ranges(keyed.select("text_key", F.coalesce(F.col(text), F.lit("")).alias("text")), length, scratch, keep_first)
    kind = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("size", T.LongType())]))
    outputs = {"n_bytes": T.LongType(), "kept": T.BinaryType(), "removed": kind}

    def cut(column: pa.Array, lists: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows, data, at in text_blocks(column):
            here = lists.slice(rows.start, rows.stop - rows.start)
            counts = here.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            starts, runs = (here.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
            first = starts + np.repeat(at[:-1], counts)
            depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + runs - 1 + length, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            if characters and len(data):
                lead = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, lead), np.diff(np.append(lead, len(data))))
            kept = data[~gone]
            at_kept = np.append(0, np.cumsum(~gone))[at]
            edge = gone.copy()
            edge[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(data)), at)
            begin = np.flatnonzero(edge)
            stop = gone.copy()
            stop[:-1] &= ~gone[1:] | np.isin(np.arange(1, len(data)), at)
            end = np.flatnonzero(stop) + 1
            of = np.searchsorted(begin, at)
            spans = pa.StructArray.from_arrays([pa.array(begin - np.repeat(at[:-1], np.diff(of))), pa.array(end - begin)], names=["start", "size"])
            yield rows, [
                pa.array(np.diff(at)),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at_kept), pa.py_buffer(kept)]).cast(pa.binary()),
                pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), spans),
            ]

    touched = map_columns(_in_filter(keyed, repeats).join(repeats, "text_key", "left"), [text, "repeats"], outputs, cut)
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    untouched = _in_filter(keyed, repeats, inside=False).withColumns({"n_bytes": F.octet_length(whole).cast("long"), "kept": whole, "removed": F.array().cast(kind)})
    whole_table = touched.drop("text_key", "repeats").unionByName(untouched.drop("text_key"))
    return whole_table.withColumnsRenamed({aside: name for name, aside in ASIDE.items()})


def cut_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """Leave each repeated string in one document and cut it from the texts of all others.

    Characters that a cut splits go too. Texts without repeats stay as they are; a document of which
    nothing is left keeps an empty text.
    """
    cut = remove_repeats(packed(docs, text), length, text, keep_first=True, characters=True)
    changed = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col(text))
    return unpacked(cut.withColumn(text, changed), docs, text)
