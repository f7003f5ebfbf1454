"""Exact search for the largest inner products.

Candidates are grouped into buckets by length. While a query's best results so far are at least ``t``, a
bucket whose longest vector cannot reach ``t`` ends the search, as all later ones are shorter. Inside a bucket
``t`` asks for a least cosine. Where that is high, a candidate's share in the query's strongest coordinate
must lie in a narrow range; where it is low, candidates only need enough length. What is left is verified by
exact products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.session import ship_package

#: Candidates and queries that meet in one task.
STRIPE, CHUNK = 2048, 2048

BUCKET = 256

#: Least cosine from which the coordinate test prunes more than it costs.
STEEP = 0.3

_SLACK = 1e-9


def pruned(query: np.ndarray, size: np.ndarray, bucket: np.ndarray, length: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which pairs of queries and bucket members may still have a product of ``least`` (per query)."""
    longest = length.max()
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(size * longest > 0, least / (size * longest), -np.inf)
        unit, shares = query / np.maximum(size, 1e-300)[:, None], bucket / np.maximum(length, 1e-300)[:, None]
    may = size[:, None] * length[None, :] >= (least - np.abs(least) * _SLACK)[:, None]
    steep = np.flatnonzero((cosine > STEEP) & (cosine <= 1))
    if len(steep):
        focus = np.abs(unit[steep]).argmax(axis=1)
        strongest, c = unit[steep, focus], cosine[steep]
        reach = np.sqrt(np.maximum((1 - c * c) * (1 - strongest * strongest), 0)) + 1e-7
        share = shares[:, focus].T
        may[steep] &= (share >= (c * strongest - reach)[:, None]) | (strongest < 0)[:, None]
        may[steep] &= (share <= (c * strongest + reach)[:, None]) | (strongest > 0)[:, None]
    return may


def best_products(query_id: np.ndarray, query: np.ndarray, vec_id: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``(query, vec_id, score)`` with the ``k`` largest products of each query, itself left out."""
    exact = np.float64 if query.shape[1] * float(np.abs(query).max(initial=0)) * float(np.abs(vectors).max(initial=0)) < 2**53 else np.int64
    size, length = (np.sqrt((v.astype(np.float64) ** 2).sum(axis=1)) for v in (query, vectors))
    order = np.argsort(-length, kind="stable")
    lowest, last = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    score, found = np.full((len(query), k), lowest), np.full((len(query), k), last)
    for start in range(0, len(order), BUCKET):
        member = order[start : start + BUCKET]
        least = np.where(score[:, -1] == lowest, -np.inf, score[:, -1].astype(np.float64))
        live = np.flatnonzero(size * length[member[0]] * (1 + _SLACK) >= least)
        if not len(live):
            break
        may = pruned(query[live], size[live], vectors[member], length[member], least[live])
        may &= query_id[live][:, None] != vec_id[member][None, :]
        some = may.any(axis=1)
        live, may = live[some], may[some]
        products = (query[live].astype(exact) @ vectors[member].astype(exact).T).astype(np.int64)
        all_scores = np.concatenate([score[live], np.where(may, products, lowest)], axis=1)
        all_ids = np.concatenate([found[live], np.where(may, vec_id[member][None, :], last)], axis=1)
        top = np.lexsort((all_ids, ~all_scores), axis=-1)[:, :k]  # ~x falls as x grows, without overflow
        score[live], found[live] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    row, place = np.nonzero(score != lowest)
    return row, found[row, place], score[row, place]


def top_products(vectors: DataFrame, is_query: str, k: int = 10, scale: float = 1024.0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``(query_id, rank, vec_id, score)``.

    Queries are the rows for which the SQL condition ``is_query`` holds; they are candidates of the others.
    Components become whole numbers, ``floor(scale * x)``, and scores are exact. Ties go to the smaller id.
    Rows without an id, and vectors that are null or hold null or non-finite components, take no part; nor
    do vectors meet others of another size. Components so large that a score might not fit a long are cut
    to the largest that does. A repeated row counts once, as a query and as a result. Queries meet all candidates
    block by block.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & finite).withColumn("__query", F.coalesce(F.expr(is_query), F.lit(False)))
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"), "__query")
    count, queries = rows.agg(F.count("*"), F.count_if("__query")).first()
    stripes, chunks = -(-count // STRIPE) or 1, -(-queries // CHUNK) or 1
    spread = F.monotonically_increasing_id()
    candidates = rows.select("vec_id", "embedding", F.lit(False).alias("query"), F.pmod(spread, F.lit(stripes)).alias("stripe"))
    candidates = candidates.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    asking = rows.where("__query").select("vec_id", "embedding", F.lit(True).alias("query"), F.pmod(spread, F.lit(chunks)).cast("int").alias("chunk"))
    asking = asking.withColumn("stripe", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))))
    met = candidates.unionByName(asking).withColumn("size", F.size("embedding"))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["query"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        largest = math.isqrt((2**63 - 1) // max(values.shape[1], 1)) - 1
        values = np.clip(np.floor(values * scale), -largest, largest).astype(np.int64)
        queries, candidates = (np.flatnonzero(side)[np.unique(ids[side], return_index=True)[1]] for side in (asks, ~asks))
        row, found, score = best_products(ids[queries], values[queries], ids[candidates], values[candidates], k)
        return pa.table({"query_id": ids[queries][row], "vec_id": found, "score": score})

    found = met.groupBy("stripe", "chunk", "size").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()  # copies of a row in several blocks share a rank
