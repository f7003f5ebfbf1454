"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the text's word shingles.
Two fingerprints that differ in few bits agree on some blocks of bits, so each fingerprint meets only those
that share such blocks with it. They are compared bit-sliced: plane ``b`` holds bit ``b`` of 64 fingerprints
in one machine word, carry-save counters add up the differing planes of 64 distances at once, and blocks in
which every distance is past the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.functions.graph import star_edges
from tracemill.llm.blocks import spread, text_blocks
from tracemill.llm.frames import map_columns, stored, text_key
from tracemill.session import ship_package

#: Most members of a block key that one comparison group takes from a side; larger keys are cut into tiles.
TILE = 1024

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(data: np.ndarray, at: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of the shingles of all texts of a block, and the offsets of each text's shingles."""
    blank = np.append(_SPACE[data], True)
    first = ~blank[:-1]
    first[1:] &= blank[:-2] | np.isin(np.arange(1, len(data)), at)
    last = ~blank[:-1] & (blank[1:] | np.isin(np.arange(1, len(data) + 1), at))
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    # the words again, one space apart
    sizes = ends - starts
    placed = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    text[spread(placed, sizes)] = _LOWER[data[spread(starts, sizes)]]
    words = np.searchsorted(starts, at)
    counts = np.diff(words)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    begin = spread(words[:-1], shingles)
    end = np.minimum(begin + shingle, np.repeat(words[1:], shingles)) - 1
    buffer, digest = text.tobytes(), xxhash.xxh64_intdigest
    spans = zip(placed[begin].tolist(), (placed + sizes)[end].tolist(), strict=True)
    return np.fromiter((digest(buffer[a:b], 42) for a, b in spans), np.uint64, len(begin)), np.append(0, np.cumsum(shingles))


def majority_bits(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Per group of hashes the word whose bits are set in over half of them; zero for an empty group."""
    out = np.zeros(len(of) - 1, np.uint64)
    full = np.flatnonzero(np.diff(of))
    if len(full):
        for bit in range(64):
            set_here = ((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32)
            over = 2 * np.add.reduceat(set_here, of[full]) > np.diff(of)[full]
            out[full] |= over.astype(np.uint64) << np.uint64(bit)
    return out


def add_fingerprint(docs: DataFrame, shingle: int = 4, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each text as a long.

    A-Z count as lower case; words end at ASCII white space. A text of fewer words than a shingle is one
    shingle; null, empty and blank texts get fingerprint zero.
    """

    def compute(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows, data, at in text_blocks(column):
            yield rows, [pa.array(majority_bits(*shingle_hashes(data, at, shingle)).view(np.int64))]

    return map_columns(docs, [text], {name: T.LongType()}, compute)


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(i, j)``, ``i < j < ends[i]``, of fingerprints that differ in ``radius`` bits at most."""
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view(np.uint64)
    rows = np.arange(n)
    words = np.where(ends > rows + 1, (ends - 1) // 64 - (rows + 1) // 64 + 1, 0)
    row, word = np.repeat(rows, words), spread((rows + 1) // 64, words)
    width = radius.bit_length()
    for cut in range(0, len(row), 1 << 16):
        i, w = row[cut : cut + (1 << 16)], word[cut : cut + (1 << 16)]
        # the counters start so that difference number radius + 1 runs over
        start = (1 << width) - 1 - radius
        counters = [np.full(len(i), _ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        over = np.zeros(len(i), np.uint64)
        own = prints[i]
        for bit in range(64):
            carry = planes[bit][w] ^ (np.uint64(0) - ((own >> np.uint64(bit)) & np.uint64(1)))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if bit % 8 == 7:
                alive = over != _ALL
                if alive.sum() < 0.7 * len(alive):
                    i, w, own, over = i[alive], w[alive], own[alive], over[alive]
                    counters = [c[alive] for c in counters]
        low, high = np.maximum(i + 1 - 64 * w, 0), np.minimum(ends[i] - 64 * w, 64)
        within = (_ALL << low.astype(np.uint64)) & (_ALL >> (64 - high).astype(np.uint64))
        match = ~over & within
        hit = np.flatnonzero(match)
        pair, place = np.nonzero(np.unpackbits(match[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        if len(pair):
            yield i[hit][pair], 64 * w[hit][pair] + place


def spanning_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest member of each number's component, from pairs taken one portion after the other."""
    root = np.arange(n)
    for i, j in pairs:
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def block_masks(radius: int) -> list[int]:
    """Bit masks, as signed longs, of which two fingerprints within the radius agree on one at least.

    Of ``radius + 2`` blocks of bits two are equal, whichever bits differ; a mask covers two blocks.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all of the distinct longs ``fingerprint`` within the radius.

    Each comparison group gives a spanning forest of its links, not all of its pairs.
    """
    ship_package(prints.sparkSession)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(radius))]))
    keyed = prints.select("fingerprint", keys.alias("key")).select("fingerprint", F.xxhash64("key.mask", "key.bits").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("fingerprint", "key"), "tiles").cast("int")
    groups = (
        keyed.join(sizes.withColumn("tiles", tiles), "key")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("fingerprint", "key", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    )
    schema = "src long, dst long"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 2), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
            changes = np.flatnonzero(rows[1:, 1] != rows[:-1, 1])
            whole = changes[-1] + 1 if len(changes) else 0  # the last group may go on in the next batch
            kept = rows[whole:]
            yield from links(rows[:whole])
        yield from links(kept)

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows) > 1:
            prints, group = rows[:, 0].copy().view(np.uint64), rows[:, 1]
            edges = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
            ends = np.repeat(edges, np.diff(np.append(0, edges)))
            root = spanning_roots(len(prints), close_pairs(prints, ends, radius))
            child = np.flatnonzero(root != np.arange(len(root)))
            if len(child):
                yield pa.RecordBatch.from_arrays([pa.array(rows[child, 0]), pa.array(rows[root[child], 0])], names=["src", "dst"])

    placed = groups.select("fingerprint", F.xxhash64("key", "a", "b").alias("group"))
    return placed.repartition("group").sortWithinPartitions("group").mapInArrow(compare, schema)


def fingerprint_roots(prints: DataFrame, radius: int) -> DataFrame:
    """Per distinct ``fingerprint`` the ``root`` of all those that links connect with it."""
    distinct = stored(prints.select("fingerprint").distinct())
    stars = star_edges(fingerprint_links(distinct, radius)).select(F.col("hi").alias("fingerprint"), F.col("lo").alias("root"))
    return stored(distinct.join(stars, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document its id, its fingerprint (a long) and ``component_id``.

    Fingerprints that differ in ``radius`` bits at most are linked; ``component_id`` is the smallest id
    that links lead to, the document's own included. Documents without an id take part, but name no group:
    where all of a group lack one, it is null.
    """
    prints = stored(add_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle).drop("text"))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = stored(fingerprint_roots(prints, radius).join(least, "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = stored(rooted.join(named, "root").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keep one document of each group of near-duplicates: that of the smallest id; documents without one come last.

    Where that id stands for several texts, the smallest digest decides; of equal rows one stays.
    """
    rows = docs.select(F.col(doc_id).alias("id"), text_key(text).alias("key"), F.col(text).alias("text"))
    prints = stored(add_fingerprint(rows, shingle).drop("text"))
    classes = fingerprint_roots(prints, radius)
    distinct = prints.groupBy("fingerprint", "id", "key").agg(F.count("*").alias("copies"))
    least = distinct.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull(), "id", "key", "copies")).alias("first"))
    firsts = stored(least).join(classes, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    firsts = stored(firsts.select(F.col("first.id").alias("__id"), F.col("first.key").alias("__key"), F.col("first.copies").alias("__copies")))
    kept = docs.join(firsts, (text_key(text) == F.col("__key")) & F.col(doc_id).eqNullSafe(F.col("__id")))
    once = kept.where("__copies = 1").select(docs.columns)
    return once.unionByName(kept.where("__copies > 1").dropDuplicates(["__id", "__key"]).select(docs.columns))
