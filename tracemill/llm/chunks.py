"""Deduplication of content-defined chunks.

A gear hash rolls over each text, and a chunk ends where the hash is small. The hash depends on the last 32
bytes only, so an insertion moves chunks but leaves those after it as they are, and a passage that several
texts share gives the same chunks in all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.llm.blocks import PrefixHash, text_blocks
from tracemill.llm.frames import in_filter, key_filter, map_columns
from tracemill.session import Scratch, ship_package

#: Mean bytes of a chunk: a shared passage of 50 words then holds several whole chunks.
CHUNK_BYTES = 32

#: Least bytes of a run of repeated chunks inside a longer text. Shorter ones are common words, not copies.
RUN_BYTES = 48

#: Bytes that the gear hash remembers: it shifts by one bit for each.
MEMORY = 32

_GEAR = np.random.default_rng(31).integers(0, 1 << 32, 256, np.uint32)

_FOUND = T.ArrayType(T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType())]))
_ARROW_FOUND = pa.struct([("digest", pa.binary()), ("start", pa.int32()), ("size", pa.int32())])


def chunk_edges(data: np.ndarray, at: np.ndarray, mean: int) -> np.ndarray:
    """Where the chunks of a block begin, and the block's end. Every text begins a chunk."""
    rolled = _GEAR[data]
    span = 1
    while span < MEMORY:
        rolled[span:] += rolled[:-span] << np.uint32(span)
        span *= 2
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = rolled < (1 << 32) // mean
    texts = np.flatnonzero(np.diff(at))
    for i in range(1, MEMORY):  # here the hash still holds bytes of the text before
        cut[np.minimum(at[texts] + i, at[texts + 1])] = False
    cut[at] = True
    return np.flatnonzero(cut)


def joined_runs(lists: pa.Array, sizes: pa.Array, least: int) -> pa.Array:
    """Join the ``(start, size)`` of each list that touch, and drop runs of fewer than ``least`` bytes.

    A run that covers its whole text, whose bytes ``sizes`` gives, stays whatever its length.
    """
    start, size = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    begins = np.append(True, (row[1:] != row[:-1]) | (start[1:] != (start + size)[:-1]))[: len(row)]
    first = np.flatnonzero(begins)
    length = np.add.reduceat(size, first) if len(first) else size
    kept = (length >= least) | (length == sizes.to_numpy(zero_copy_only=False)[row[first]])
    first, length = first[kept], length[kept]
    of = np.append(0, np.cumsum(np.bincount(row[first], minlength=len(lists)))).astype(np.int32)
    spans = [pa.array(start[first]), pa.array(length.astype(np.int32))]
    return pa.ListArray.from_arrays(pa.array(of), pa.StructArray.from_arrays(spans, names=["start", "size"]))


def repeated_chunks(docs: DataFrame, mean: int = CHUNK_BYTES, least: int = RUN_BYTES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Replace each text by the parts of it that came before.

    Adds ``n_bytes``, ``n_chunks`` and ``removed``, the ``(start, size)`` in bytes of the runs of chunks
    that occur earlier in the same text or in a document of smaller id. The first occurrence stays, and so
    do runs of fewer than ``least`` bytes that are not the whole text. A missing id comes before all others; null and empty texts have
    no chunks.
    """
    scratch = Scratch(docs.sparkSession, "chunks")
    ship_package(docs.sparkSession)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = PrefixHash(32)
        for batch in batches:
            for _, data, at in text_blocks(batch.column(0)):
                edges = chunk_edges(data, at, mean)
                once, n = np.unique(prefix.read(data).of(edges[:-1], edges[1:]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64)), pa.array(n)], names=["hash", "n"])

    counts = docs.select(text).mapInArrow(hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    bits = key_filter(counts.where("n > 1").select("hash"))

    def chunks(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        prefix = PrefixHash(32)
        for rows, data, at in text_blocks(column):
            edges = chunk_edges(data, at, mean)
            start, end = edges[:-1], edges[1:]
            maybe = np.flatnonzero(in_filter(bits, prefix.read(data).of(start, end)))
            first = np.searchsorted(start, at)
            of = np.searchsorted(maybe, first)
            own = np.repeat(at[:-1], np.diff(of))
            start, end, buffer = start[maybe], end[maybe], data.tobytes()
            digests = [hashlib.blake2b(buffer[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            found = [pa.array(digests, pa.binary()), pa.array((start - own).astype(np.int32)), pa.array((end - start).astype(np.int32))]
            lists = pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), pa.StructArray.from_arrays(found, fields=list(_ARROW_FOUND)))
            yield rows, [pa.array(np.diff(at)), pa.array(np.diff(first)), lists]

    outputs = {"n_bytes": T.LongType(), "n_chunks": T.LongType(), "found": _FOUND}
    rows = map_columns(docs.drop("removed"), [text], outputs, chunks).drop(text)
    rows = scratch.store(rows.withColumn("__row", F.monotonically_increasing_id()))
    each = rows.select(F.struct(F.col(f"`{doc_id}`").alias("id"), F.col("__row").alias("row")).alias("doc"), F.explode("found").alias("chunk"))
    each = each.select("chunk.digest", F.struct("doc.id", "doc.row", "chunk.start").alias("place"), "chunk.size")
    firsts = scratch.store(each.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = each.join(firsts, "digest").where("not place <=> first")
    spans = later.groupBy(F.col("place.row").alias("__row")).agg(F.sort_array(F.collect_list(F.struct(F.col("place.start").alias("start"), "size"))).alias("removed"))
    kind = "array<struct<start:int,size:int>>"
    rows = rows.drop("found").join(spans, "__row", "left").withColumn("removed", F.coalesce("removed", F.array().cast(kind))).drop("__row")
    pairs = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("size", T.IntegerType())]))
    return map_columns(rows, ["removed", "n_bytes"], {"removed": pairs}, lambda lists, sizes: iter([(slice(0, len(lists)), [joined_runs(lists, sizes, least)])]))
