"""Near-duplicate documents by a set similarity join over word shingles.

The join follows chosen paths: every tree sends a document down by one of its minwise tokens, the smallest shingle
under a random order, and two similar documents choose the same token about as often as they share shingles. A
node with many documents branches again on several tokens picked by its path; a small one is compared exhaustively.
Independent trees bring the recall up: a pair at the threshold misses all of ``TREES`` with probability
``(1 - similarity) ** TREES``, 3 in a million at 0.8.

The nodes hold signatures of fixed size. Only texts with a likely partner are read again, once for about every
such node, and their links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.functions.graph import star_edges
from tracemill.llm.blocks import mix, text_blocks
from tracemill.llm.frames import in_filter, key_filter, map_columns, stored, text_key
from tracemill.llm.simhash import TILE, shingle_hashes, spanning_roots
from tracemill.session import Scratch, ship_package

#: Minwise tokens of a signature; the first ``TREES`` are the roots' choices.
TOKENS, TREES = 64, 8

#: Documents of a node that are compared exhaustively, tokens on which a larger node branches, and levels of it.
SMALL, BRANCHES, LEVELS = 2 * TILE, 4, 3

#: Equal tokens short of the expected number at which a pair still counts as likely: some four standard deviations.
SLACK = 0.2


def distinct_sets(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each group in order, and the groups' offsets."""
    group = np.repeat(np.arange(len(of) - 1), np.diff(of))
    order = np.lexsort((hashes, group))
    hashes, group = hashes[order], group[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1]))[: len(hashes)]
    return hashes[first], np.searchsorted(group[first], np.arange(len(of)))


def signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per set the ``TOKENS`` minwise tokens, 32 bits of each; the sets must not be empty."""
    factors = np.random.default_rng(12).integers(1, 1 << 63, TOKENS, np.uint64) | np.uint64(1)
    out = np.empty((len(at) - 1, TOKENS), np.uint32)
    for i, factor in enumerate(factors):
        out[:, i] = np.minimum.reduceat((mix(hashes * factor) >> np.uint64(32)).astype(np.uint32), at[:-1])
    return out


def add_sets(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Add ``n_shingles``, a digest of the set, and its signature; the last two are null for an empty set."""

    def compute(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows, data, at in text_blocks(column):
            hashes, at = distinct_sets(*shingle_hashes(data, at, shingle))
            size = np.diff(at)
            full = np.flatnonzero(size)
            digest, signature = np.full(len(size), None), np.full(len(size), None)
            if len(full):
                tokens = signatures(hashes, np.append(at[full], at[-1]))
                for i, row in zip(full, tokens, strict=True):
                    digest[i], signature[i] = xxhash.xxh3_128_digest(hashes[at[i] : at[i + 1]]), row.tobytes()
            yield rows, [pa.array(size), pa.array(digest, pa.binary()), pa.array(signature, pa.binary())]

    return map_columns(docs, [text], {"n_shingles": T.LongType(), "digest": T.BinaryType(), "signature": T.BinaryType()}, compute)


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _node(path: np.ndarray, choice: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The number of the node that a token of a choice leads to."""
    return mix(mix(path ^ choice.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) + token.astype(np.uint64)).view(np.int64)


def _roots(tokens: np.ndarray) -> np.ndarray:
    trees = np.arange(TREES)
    return _node(np.zeros(1, np.uint64), trees[None, :], tokens[:, :TREES])


def _plant(sets: DataFrame) -> DataFrame:
    """Each set in the root node of every tree in which it may meet another: ``(node, tree, digest, signature)``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(_roots(_tokens(batch.column(0))).ravel())], names=["node"])

    shared = sets.select("signature").mapInArrow(keys, "node long").groupBy("node").count().where("count > 1").select("node")
    bits = sets.sparkSession.sparkContext.broadcast(key_filter(shared))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nodes = _roots(_tokens(batch.column(1)))
                row, tree = np.nonzero(in_filter(bits.value, nodes.ravel()).reshape(nodes.shape))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[row, tree]), pa.array(tree.astype(np.int32)), *(c.take(pa.array(row)) for c in batch.columns)], names=["node", "tree", "digest", "signature"])

    return sets.select("digest", "signature").mapInArrow(rows, "node long, tree int, digest binary, signature binary")


def _branch(nodes: DataFrame) -> DataFrame:
    """Send the sets of each node down by ``BRANCHES`` tokens that the node's path picks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                path, tokens = batch.column(0).to_numpy().view(np.uint64), _tokens(batch.column(3))
                start = mix(path) % np.uint64(TOKENS)
                for i in range(BRANCHES):
                    choice = ((start + np.uint64(i * (TOKENS // BRANCHES) + 1)) % np.uint64(TOKENS)).astype(np.int64)
                    node = _node(path, choice + TREES, tokens[np.arange(len(choice)), choice])
                    yield pa.RecordBatch.from_arrays([pa.array(node), *batch.columns[1:]], names=batch.schema.names)

    return nodes.mapInArrow(rows, nodes.schema)


def small_nodes(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """The leaves of all trees, with ``a`` and ``b``: a set takes part in the comparison of two tiles of its node.

    Nodes that stay large after ``LEVELS`` branchings, as those of thousands of near copies do, are cut into tiles,
    and every two tiles are compared.
    """
    leaves, nodes = [], scratch.store(_plant(sets))
    for level in range(LEVELS + 1):
        sizes = scratch.store(nodes.groupBy("node").agg(F.count("*").alias("members")).where(F.col("members") > SMALL))
        large = not sizes.isEmpty()
        leaves.append((nodes.join(sizes, "node", "left_anti") if large else nodes).withColumns({"a": F.lit(0), "b": F.lit(0)}))
        if not large:
            break
        nodes = nodes.join(sizes, "node")
        if level < LEVELS:
            nodes = scratch.store(_branch(nodes.drop("members")))
            continue
        tiles = F.ceil(F.col("members") / TILE).cast("int")
        tile = F.pmod(F.xxhash64("digest", "node"), tiles).cast("int")
        nodes = nodes.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        leaves.append(nodes.withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}).drop("members", "tile", "other"))
    return reduce(DataFrame.unionByName, leaves)


def likely_groups(tokens: np.ndarray, trees: np.ndarray, least: float) -> np.ndarray:
    """The smallest member that likely links lead to, among the sets of one node.

    A pair counts in the first tree in which its sets choose the same token, so that others need not compare it.
    """
    n = len(tokens)
    earlier = np.arange(TREES)[None, :] < trees[:, None]

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(n - 1):
            equal = tokens[i + 1 :] == tokens[i]
            likely = np.count_nonzero(equal, axis=1) >= least * TOKENS
            j = np.flatnonzero(likely)
            j = j[~(equal[j, :TREES] & earlier[i]).any(axis=1)]
            if len(j):
                yield np.full(len(j), i), i + 1 + j

    return spanning_roots(n, pairs())


def _likely(leaves: DataFrame, least: float) -> DataFrame:
    """Sets with a likely partner, as ``(digest, group)``."""

    def groups(key: np.uint64, rows: pa.Table) -> pa.RecordBatch | None:
        root = likely_groups(_tokens(rows["signature"]), rows["tree"].to_numpy(), least)
        member = np.flatnonzero(np.bincount(root, minlength=len(root))[root] > 1)
        if len(member):
            number = mix(key ^ root[member].astype(np.uint64)).view(np.int64)
            return pa.RecordBatch.from_arrays([rows["digest"].combine_chunks().take(pa.array(member)), pa.array(number)], names=["digest", "group"])

    return _by_group(leaves.select(F.xxhash64("node", "a", "b").alias("group"), "tree", "digest", "signature"), groups, "digest binary, group long")


def _by_group(rows: DataFrame, compare: Callable[[np.uint64, pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply a function to the rows of each ``group``, the first column; a task holds one group at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column(0).to_numpy()
            ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
            start = 0
            for end in ends:
                if kept and kept[-1].column(0)[0].as_py() != group[start]:
                    yield from done(kept)
                    kept = []
                kept.append(batch.slice(start, end - start))
                start = end
        if kept:
            yield from done(kept)

    def done(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(p.num_rows for p in parts) > 1:
            found = compare(parts[0].column(0).to_numpy()[:1].view(np.uint64)[0], pa.Table.from_batches(parts))
            if found is not None:
                yield found

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def links_of_sets(hashes: np.ndarray, at: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose intersection is ``percent`` % of their union at least, without cycles.

    Each set that a link reaches is compared with all sets that none has reached yet.
    """
    shingles, place = np.unique(hashes, return_inverse=True)
    size, marked = np.diff(at), np.zeros(len(shingles), np.int64)
    rest, reached = np.arange(len(size)), []
    while len(rest) or reached:
        if reached:
            i = reached.pop()
        else:
            i, rest = int(rest[0]), rest[1:]
        if not len(rest):
            return
        own = place[at[i] : at[i + 1]]
        marked[own] = 1
        fits = (100 * size[rest] >= percent * size[i]) & (100 * size[i] >= percent * size[rest])
        other = rest[fits]
        if len(other):
            lengths = size[other]
            starts = np.cumsum(lengths) - lengths
            member = np.arange(lengths.sum()) + np.repeat(at[other] - starts, lengths)
            both = np.add.reduceat(marked[place[member]], starts)
            linked = other[100 * both >= percent * (lengths + size[i] - both)]
            if len(linked):
                yield from ((i, int(j)) for j in linked)
                reached.extend(linked.tolist())
                rest = rest[~np.isin(rest, linked)]
        marked[own] = 0


def _confirmed(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(src, dst)`` between the digests of the texts of each group, on their full sets."""

    def compare(_: np.uint64, rows: pa.Table) -> pa.RecordBatch | None:
        digest = rows["digest"].to_pylist()
        first = np.array(list({d: i for i, d in enumerate(digest)}.values()))
        parts, sizes = [], []
        for _, data, at in text_blocks(rows["text"].take(pa.array(first))):
            hashes, at = distinct_sets(*shingle_hashes(data, at, shingle))
            parts.append(hashes)
            sizes.append(np.diff(at))
        at = np.append(0, np.cumsum(np.concatenate(sizes)))
        links = [(digest[first[i]], digest[first[j]]) for i, j in links_of_sets(np.concatenate(parts), at, percent)]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.binary()) for i in range(2)], names=["src", "dst"]) if links else None

    return _by_group(texts, compare, "src binary, dst binary")


def set_groups(docs: DataFrame, shingle: int = 4, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document its id, ``n_shingles`` (the size of its set of word shingles) and ``component_id``.

    Sets are linked when they share ``percent`` % of their union; ``component_id`` is the smallest id that links
    lead to, the document's own included. A-Z count as lower case; words end at ASCII white space. A text of fewer
    words than a shingle is one shingle. Null, empty and blank texts have no shingles and no links. Documents
    without an id take part, but name no group. Repeated rows stay; an empty table gives no rows; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "set-join")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = scratch.store(add_sets(docs.withColumn("key", text_key("text")), shingle).drop("text"))
    # sets of several documents are compared once, by the text of the smallest id
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "signature")).alias("first")
    classes = scratch.store(known.where("digest is not null").groupBy("digest").agg(first).select("digest", "first.doc_id", "first.key", "first.signature"))
    members = scratch.store(_likely(small_nodes(classes, scratch), percent / 100 - SLACK).distinct())
    sources = members.join(classes.select("digest", F.col("doc_id").alias("id"), "key"), "digest")
    same = (text_key("text") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    texts = docs.join(sources, same).select("group", "digest", "text")
    links = scratch.store(_confirmed(texts, shingle, percent).distinct())
    stars = star_edges(links).select(F.col("hi").alias("digest"), F.col("lo").alias("root"))
    rooted = scratch.store(classes.select("digest", "doc_id").join(stars, "digest", "left").withColumn("root", F.coalesce("root", "digest")))
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = scratch.store(rooted.join(named, "root").select("digest", "component_id"))
    return known.join(named, "digest", "left").select("doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
