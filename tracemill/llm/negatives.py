"""Hard negatives for contrastive training, by exact scores from subset-sum tables.

The whole-number components of an anchor are taken in groups of eight, and a table holds the sum of every subset
of a group (the Four-Russians method). A candidate's components lie in bit planes: byte ``g`` of plane ``b`` holds
bit ``b`` of the eight components of group ``g``. So a byte looks up what its plane adds to the product, and the
planes are added up from the highest to the lowest, doubling the sum in between.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tracemill.llm.frames import stored
from tracemill.session import ship_package

#: Candidates and anchors that meet in one task.
STRIPE, CHUNK = 8192, 8192

#: Anchors whose tables are held at a time, and candidates that look them up: both fit the processor's cache.
TABLES, LOOKUPS = 64, 2048


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight components and subset of it (a byte) the sum in each anchor."""
    n, width = anchors.shape
    groups = np.zeros((-(-width // 8) * 8, n), anchors.dtype)
    groups[:width] = anchors.T
    groups = groups.reshape(-1, 8, n)
    sums = np.zeros((len(groups), 256, n), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The bits of whole numbers in two's complement, lowest plane first: ``(plane, group of eight, row)``."""
    width = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((values >> bit & 1).astype(bool), axis=1, bitorder="little").T for bit in range(width)])


def products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all rows in ``planes`` with all anchors in ``sums``."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for plane in range(len(planes) - 1, -1, -1):
        total += total
        add = np.subtract if plane == len(planes) - 1 else np.add  # the highest bit counts as negative
        for group, byte in zip(sums, planes[plane], strict=True):
            add(total, np.take(group, byte, axis=0, out=found, mode="clip"), out=total)
    return total


def anchor_scores(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each anchor and its scores with all candidates."""
    largest = anchors.shape[1] * (float(np.abs(anchors).max(initial=0)) + 1) * (float(np.abs(candidates).max(initial=0)) + 1) * 2
    anchors, planes = anchors.astype(np.int32 if largest < 2**31 else np.int64), bit_planes(candidates)
    for first in range(0, len(anchors), TABLES):
        sums = subset_sums(anchors[first : first + TABLES])
        scores = np.concatenate([products(sums, planes[:, :, at : at + LOOKUPS]) for at in range(0, len(candidates), LOOKUPS)]).T
        for i, row in enumerate(scores):
            yield first + i, row.astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        place = np.flatnonzero(scores >= least)
    else:
        place = np.arange(len(scores))
    return place[np.lexsort((ids[place], -scores[place]))[:k]]


def _table(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *(r[i] for r in rows)]) for i, n in enumerate(names)})


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: float = 256.0,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and positive the best rows of other labels that come close to the positive.

    Anchors are the rows for which the SQL condition ``is_anchor`` holds. An anchor's positives are the rows of its
    own label with the highest scores; the negatives of a positive are the highest rows of other labels whose score
    lies between ``percent`` % of the positive's and the positive's own. Scores are exact inner products of the
    components ``floor(scale * x)``; ties go to the smaller id. Columns: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without an id or a label, and vectors that are null or hold null or non-finite components, take no part;
    vectors meet only those of their own size. Of several rows with one id the one with the smallest label, then
    vector, counts. Components so large that a score might not fit a long are cut to the largest that does. An empty
    table gives no rows; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = _usable(vectors, is_anchor, vec_id, embedding, label)
    count, anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    rows = rows.withColumn("stripe", _share("vec_id", count, STRIPE)).withColumn("chunk", _share("vec_id", anchors, CHUNK))

    def own_label(table: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, same in _scored(table, scale):
            of = np.flatnonzero(same & (ids != anchor["vec_id"]))
            place = of[best(scores[of], ids[of], positives)]
            found.append((np.full(len(place), anchor["vec_id"]), ids[place], scores[place]))
        return _table(found, ["anchor_id", "positive_id", "score"])

    def other_labels(table: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, ids, same in _scored(table, scale):
            wanted = anchor["positives"] or []
            spans = [(-(-percent * p["score"] // 100), p["score"], p["positive_id"]) for p in wanted]
            spans = [s for s in spans if s[0] <= s[1]]
            if not spans:
                continue
            near = np.flatnonzero(~same & (scores >= min(s[0] for s in spans)) & (scores <= max(s[1] for s in spans)))
            near = near[np.lexsort((ids[near], -scores[near]))]
            falling = -scores[near]
            for least, most, positive in spans:
                first = np.searchsorted(falling, -most)
                place = near[first : min(first + negatives, np.searchsorted(falling, -least, "right"))]
                found.append((np.full(len(place), anchor["vec_id"]), np.full(len(place), positive), ids[place], np.full(len(place), most), scores[place]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    none = F.lit(None).cast("array<struct<positive_id:long,score:long>>")
    near = _meet(rows.withColumn("positives", none), count, anchors).applyInArrow(own_label, "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    asking = rows.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    far = _meet(asking, count, anchors).applyInArrow(other_labels, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _usable(vectors: DataFrame, is_anchor: str, vec_id: str, embedding: str, label: str) -> DataFrame:
    """One row for each id that takes part: ``vec_id``, ``label`` (as text), ``embedding`` and whether it is an anchor."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(embedding).isNotNull() & finite
    content = F.struct(
        F.col(label).alias("order"),
        F.col(embedding).cast("array<double>").alias("embedding"),
        F.col(label).cast("string").alias("label"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("anchor"),
    )
    rows = vectors.where(whole).select(F.col(vec_id).cast("long").alias("vec_id"), content.alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row"))
    return stored(rows.select("vec_id", "row.label", "row.embedding", "row.anchor"))


def _share(key: str, rows: int, size: int) -> Column:
    """One of as many even shares of the rows as keep each near ``size``; it follows from the key alone."""
    return F.pmod(F.xxhash64(key), F.lit(-(-rows // size) or 1)).cast("int")


def _meet(rows: DataFrame, count: int, anchors: int) -> GroupedData:
    """Groups in which each anchor meets each row once: a row goes to all chunks of anchors, an anchor to all stripes."""
    stripes, chunks = -(-count // STRIPE) or 1, -(-anchors // CHUNK) or 1
    as_row = F.transform(F.sequence(F.lit(0), F.lit(chunks - 1)), lambda c: F.struct(F.col("stripe").alias("stripe"), c.alias("chunk"), F.lit(False).alias("asks")))
    as_anchor = F.transform(F.sequence(F.lit(0), F.lit(stripes - 1)), lambda s: F.struct(s.alias("stripe"), F.col("chunk").alias("chunk"), F.lit(True).alias("asks")))
    places = F.explode(F.when(F.col("anchor"), F.concat(as_row, as_anchor)).otherwise(as_row))
    placed = rows.select("vec_id", "label", "embedding", "positives", places.alias("place"))
    kept = F.when(F.col("place.asks"), F.col("positives")).alias("positives")
    return placed.select("vec_id", "label", "embedding", kept, "place.*", F.size("embedding").alias("size")).groupBy("stripe", "chunk", "size")


def _scored(table: pa.Table, scale: float) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor of a group with its scores, the ids that they belong to, and which of those have its label."""
    ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
    labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    largest = math.isqrt((2**63 - 1) // max(values.shape[1], 1)) - 1
    values = np.clip(np.floor(values * scale), -largest, largest).astype(np.int64)
    anchors = table.filter(pa.array(asks)).select(["vec_id", "positives"]).to_pylist()
    if not anchors or asks.all():
        return
    own = labels[asks]
    for i, scores in anchor_scores(values[asks], values[~asks]):
        yield anchors[i], scores, ids[~asks], labels[~asks] == own[i]
