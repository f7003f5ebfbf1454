"""How far the sources of each language are apart in the words they use.

Kept terms of a language are numbered, and each source's counts are the leaves of a segment tree over these
numbers. Trees are hash-consed: subtrees with the same counts are one node, so a rare term that most sources lack
costs little. Two trees are priced by going down both at once; every pair of nodes that meets is priced once,
however often it occurs. The trees are cut below their top, and each task holds one block of terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm.blocks import flat_bytes
from tracemill.session import Scratch, ship_package

#: Terms of a block, about, and sources of a tile: what two tiles hold of a block meets in one task.
BLOCK, TILE = 4096, 64

#: Shares are whole numbers of this part of one.
WHOLE = 10**9

#: Entries of the counts in a task before they are sent on, and bytes of a text that are split at a time.
ENTRIES, PART = 500_000, 1 << 22

_TERM = np.full(256, 0x20, np.uint8)
_TERM[0x80:] = np.arange(0x80, 0x100)
_TERM[ord("a") : ord("z") + 1] = _TERM[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, part by part: runs of letters and of all characters outside ASCII, A-Z as lower case."""
    text, start = text.translate(_TERM.tobytes()), 0
    while start < len(text):
        end = text.find(b" ", start + PART)
        end = end if end >= 0 else len(text)
        yield text[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term in the texts of every ``(lang, source)``, and how many of them hold it.

    Each pair of ``lang`` and ``source`` also has a row without a term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            data, at = flat_bytes(batch.column(0))
            for i, group in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                n, holding = totals.setdefault(group, (Counter(), Counter()))
                present: set[bytes] = set()
                for part in terms(data[at[i] : at[i + 1]].tobytes()):
                    n.update(part)
                    present.update(part)
                holding.update(present)
            if sum(len(n) for n, _ in totals.values()) > ENTRIES:
                yield from rows(totals)
                totals = {}
        yield from rows(totals)

    def rows(totals: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, holding) in totals.items():
            term = [None, *n]
            columns = [pa.array([lang] * len(term), pa.string()), pa.array([source] * len(term), pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
            counts = [pa.array([0, *n.values()], pa.int64()), pa.array([0, *(holding[t] for t in n)], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names=["lang", "source", "term", "n", "docs"])

    found = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(WHOLE * (count + 2) / total)``, exact for totals below 9 * 10^15."""
    rest, found = count + 2, np.zeros_like(count)
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return found + 1


class SegmentTrees:
    """One tree over the columns of each row of counts; equal subtrees of any rows are one node.

    ``levels`` go from the root down; each holds the two children of its nodes, the last the counts. Columns are
    filled up to a power of two with -1, which has no price.
    """

    def __init__(self, counts: np.ndarray) -> None:
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        nodes = np.full((len(counts), width), -1, np.int64)
        nodes[:, : counts.shape[1]] = counts
        values, node = np.unique(nodes, return_inverse=True)
        self.levels, node = [values], node.reshape(nodes.shape)
        while node.shape[1] > 1:
            size = node.max() + 1
            values, inverse = np.unique(node[:, ::2] * size + node[:, 1::2], return_inverse=True)
            self.levels.insert(0, np.stack([values // size, values % size]))
            node = inverse.reshape(len(counts), -1)
        self.roots = node[:, 0]

    def price(self, left: np.ndarray, right: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """The divergence of each pair of rows, the sum over all columns."""
        pair, a, b, met = np.arange(len(left)), self.roots[left], self.roots[right], []
        for children in self.levels[:-1]:
            size = int(children.max()) + 1
            below = np.concatenate([(pair * size + children[side][a]) * size + children[side][b] for side in range(2)])
            below, inverse = np.unique(below, return_inverse=True)
            met.append(inverse)
            pair, a, b = below // (size * size), below // size % size, below % size
        counts = self.levels[-1]
        value = np.zeros(len(pair), np.int64)
        real = np.flatnonzero(counts[a] >= 0)
        p, q = share(counts[a[real]], totals[left[pair[real]]]), share(counts[b[real]], totals[right[pair[real]]])
        value[real] = (p - q) * (p - q) // (p + q)
        for inverse in reversed(met):
            value = value[inverse].reshape(2, -1).sum(axis=0)
        return value


def _price_tiles(table: pa.Table) -> pa.Table:
    """Divergence on one block of terms between the sources of two tiles: ``(lang, left, right, value)``."""
    number, tile = table["number"].to_numpy(), table["tile"].to_numpy()
    low, high = table["a"][0].as_py(), table["b"][0].as_py()
    left, right = np.nonzero((number[:, None] < number[None, :]) & ((tile[:, None] != tile[None, :]) | (low == high)))
    counts = np.zeros((len(number), table["terms"][0].as_py()), np.int64)
    for i, held in enumerate(table["held"].to_pylist()):
        for entry in held or ():
            counts[i, entry["position"]] = entry["n"]
    value = np.zeros(len(left), np.int64)
    if counts.shape[1]:
        trees, totals = SegmentTrees(counts), table["total"].to_numpy()
        step = max(1, (1 << 20) // counts.shape[1])
        for i in range(0, len(left), step):
            value[i : i + step] = trees.price(left[i : i + step], right[i : i + step], totals)
    source = table["source"].combine_chunks()
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(left), pa.string()), "left": source.take(pa.array(left)), "right": source.take(pa.array(right)), "value": value})


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + cast({count} + 2 as decimal(20, 0)) * {WHOLE} div {total}")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    A language keeps the terms that ``least_docs`` of its documents hold. In a group with ``n`` occurrences of a
    term and ``total`` of all kept terms, its share is ``p = 1 + floor(10^9 * (n + 2) / (total + 2 * terms))``; the
    divergence of two shares is ``floor((p - q)^2 / (p + q))``. Columns: ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (from 1; ties by item).

    - part ``pair``: each other source of the language, with the divergence summed over all kept terms;
    - part ``term``: the ``top`` terms of the source that are more frequent in it than in the language, with the
      divergence of the two shares.

    Null texts, languages and sources count as empty. Each row counts as a document, repeated ones too. A source
    without terms still has its pairs; a language with one source has none. An empty table gives no rows; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts = scratch.store(term_counts(docs))
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs)
    kept = scratch.store(kept.drop("docs"))
    langs = counts.select("lang").distinct().join(kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("sum")), "lang", "left")
    size = F.coalesce("vocabulary", F.lit(0))
    langs = langs.select(
        "lang",
        F.greatest(F.ceil(size / BLOCK), F.lit(1)).cast("int").alias("blocks"),
        (2 * size).alias("smoothing"),
        (F.coalesce("sum", F.lit(0)) + 2 * size).alias("lang_total"),
    )
    langs = scratch.store(langs)
    order = Window.partitionBy("lang", "block").orderBy(F.desc("lang_n"), "term")
    placed = kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    placed = scratch.store(placed.select("lang", "term", "lang_n", "lang_total", "block", (F.row_number().over(order) - 1).alias("position")))
    held = scratch.store(counts.where("term is not null").join(placed, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "lang_total", "block", "position"))

    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("sum"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = groups.select("lang", "source", "blocks", (F.coalesce("sum", F.lit(0)) + F.col("smoothing")).alias("total"), number.alias("number"))
    groups = scratch.store(groups.withColumn("tile", F.floor(F.col("number") / TILE).cast("int")))

    # every source meets each block, also those of whose terms it has none
    tiles = groups.groupBy("lang").agg(F.max("tile").alias("last"))
    terms_of = placed.groupBy("lang", "block").agg(F.count("*").cast("int").alias("terms"))
    vectors = held.groupBy("lang", "source", "block").agg(F.collect_list(F.struct("position", "n")).alias("held"))
    rows = groups.join(tiles, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.join(terms_of, ["lang", "block"], "left").join(vectors, ["lang", "source", "block"], "left")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    rows = rows.select("lang", "source", "block", "total", "number", "tile", "held", F.coalesce("terms", F.lit(0)).alias("terms"), F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    priced = rows.groupBy("lang", "block", "a", "b").applyInArrow(_price_tiles, "lang string, left string, right string, value long")
    priced = priced.groupBy("lang", "left", "right").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in (("left", "right"), ("right", "left"))]))
    pairs = priced.select("lang", "value", both.alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    p = held.join(groups.select("lang", "source", "total"), ["lang", "source"]).where("n > 0")
    p = p.withColumn("p", _share("n", "total")).withColumn("q", _share("lang_n", "lang_total")).where("p > q")
    marks = p.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = marks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(ranked)
