"""Skew-safe sequence primitives: consecutive pairs and positions within a key.

A window partitioned by a key puts every row of that key into one task. When
one key holds a large share of the rows (a hub object touching half of all
events), that task does the whole job alone. These primitives range-partition
on ``(key, order...)`` instead, so a hot key's rows spread over many
contiguous partitions. Within a partition the work is a window over
``(partition, key)`` groups, whose size is bounded by one partition; the
seams between partitions are stitched with a small table holding one row per
``(partition, key)`` group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.session import checkpoint_dir

PID = "_pid"


def _range_split(df: DataFrame, key: str, order: list[str], partitions: int | None) -> DataFrame:
    """Range-partition and tag each row with its partition id.

    The tagged frame is checkpointed: every later branch must see the same
    partition ids, and neither a re-run of the range sampling nor a different
    adaptive coalescing may change them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).withColumn(PID, F.spark_partition_id())
    return split.checkpoint()


def consecutive_pairs(df: DataFrame, key: str, order: list[str], carry: list[str], partitions: int | None = None) -> DataFrame:
    """Every pair of consecutive rows of a key in ``order``.

    Returns ``key`` plus ``<c>`` (earlier row) and ``next_<c>`` (later row) for
    every column in ``carry``.
    """
    cols = list(dict.fromkeys(order + carry))
    r = _range_split(df.select(key, *cols), key, order, partitions)
    w = Window.partitionBy(PID, key).orderBy(*order)
    x = r.select(
        key,
        PID,
        *cols,
        F.lead(F.lit(True)).over(w).alias("_has_next"),
        *[F.lead(c).over(w).alias(f"next_{c}") for c in cols],
        F.row_number().over(w).alias("_rn"),
    )
    inner = x.where(F.col("_has_next")).select(key, *carry, *[f"next_{c}" for c in carry])
    heads = x.where(F.col("_rn") == 1).select(key, PID, *[F.col(c).alias(f"next_{c}") for c in carry])
    hw = Window.partitionBy(key).orderBy(PID)
    following = heads.select(
        key,
        F.lag(PID).over(hw).alias(PID),
        *[F.col(f"next_{c}") for c in carry],
    ).where(F.col(PID).isNotNull())
    tails = x.where(F.col("_has_next").isNull()).select(key, PID, *carry)
    seams = tails.join(following, [key, PID]).select(key, *carry, *[f"next_{c}" for c in carry])
    return inner.unionByName(seams)


def positions(df: DataFrame, key: str, order: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order`` without a per-key window.

    The local row number inside a ``(partition, key)`` group plus the sizes of
    the key's groups in earlier partitions (a running sum over the small group
    table).
    """
    r = _range_split(df, key, order, partitions)
    w = Window.partitionBy(PID, key).orderBy(*order)
    x = r.withColumn("_local", F.row_number().over(w))
    sizes = x.groupBy(key, PID).agg(F.count(F.lit(1)).alias("_size"))
    sw = Window.partitionBy(key).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, PID, F.coalesce(F.sum("_size").over(sw), F.lit(0)).alias("_offset"))
    return x.join(offsets, [key, PID]).withColumn(name, F.col("_offset") + F.col("_local")).drop(PID, "_local", "_offset")
