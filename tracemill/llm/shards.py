"""Reproducible shuffling into shards of equal row counts.

Rows get global numbers in an order that depends on their values alone. A keyed permutation of these
numbers is the shuffle: position ``p`` goes to shard ``p mod shards``, slot ``p div shards``. So the place of
any row can be computed from its number, and a shard's rows from the shard and slot.

The permutation is a Feistel network on pairs of digits: a number below the square of ``side`` is split into
two digits, and each round shifts one digit by a hash of the other. Numbers past the row count go round
again until they fall below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups in which rows are numbered; their counts are one small table.
BUCKETS = 4096

ROUNDS = 4

#: Most turns of a number that keeps falling outside. Fewer than one in ``side`` does, so chains of two are rare.
WALK = 64


def permuted(number: Column, total: Column, seed: int) -> Column:
    """Where a keyed permutation of ``0 .. total - 1`` sends a number."""
    side = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    other = F.ceil(total / side).cast("long")

    def turn(p: Column, i: Column) -> Column:
        even = i % 2 == 0
        shift = F.xxhash64(F.lit(seed), i, F.when(even, p["b"]).otherwise(p["a"]))
        a = F.when(even, F.pmod(p["a"] + F.pmod(shift, side), side)).otherwise(p["a"])
        b = F.when(even, p["b"]).otherwise(F.pmod(p["b"] + F.pmod(shift, other), other))
        return F.struct(a.alias("a"), b.alias("b"))

    def network(n: Column) -> Column:
        digits = F.struct(F.floor(n / other).cast("long").alias("a"), F.pmod(n, other).alias("b"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, turn, lambda p: p["a"] * other + p["b"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), network(number), lambda at, _: F.when(at < total, at).otherwise(network(at)))
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("the permutation did not return below the row count")).cast("long"))


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``row_number``, from 0 without gaps, and ``row_count``; the order follows from the rows' values.

    Equal rows are counted first and spread out again at the end, so many copies of one row do not meet.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    distinct = rows.groupBy(*columns).agg(F.count("*").alias("__copies"))
    distinct = distinct.withColumn("__bucket", F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)))
    sizes = distinct.groupBy("__bucket").agg(F.sum("__copies").alias("__size"))
    every = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select(
        "__bucket",
        (F.sum("__size").over(every) - F.col("__size")).alias("__start"),
        F.sum("__size").over(Window.partitionBy()).alias("row_count"),
    )
    inside = Window.partitionBy("__bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.col("__start") + F.sum("__copies").over(inside) - F.col("__copies")
    return distinct.join(F.broadcast(starts), "__bucket").withColumn("__first", first).select(
        *columns, F.explode(F.sequence(F.col("__first"), F.col("__first") + F.col("__copies") - 1)).alias("row_number"), "row_count"
    )


#: Columns that numbering adds, and what those of the rows with such names are called meanwhile.
ASIDE = {"row_number": "__row_number", "row_count": "__row_count"}


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps) to each row; shard sizes differ by one at most.

    The same rows get the same places whatever their order, files or partitions. Equal rows are
    interchangeable, nulls are values like others, and no rows give no rows. The columns must be orderable.
    Columns of the rows that are named ``shard`` or ``slot`` are replaced and have no say in the places.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    place = numbered(rows.select(*[F.col(f"`{c}`").alias(ASIDE.get(c, c)) for c in kept])).withColumn("__place", permuted(F.col("row_number"), F.col("row_count"), seed))
    return place.select(
        *[F.col(f"`{ASIDE.get(c, c)}`").alias(c) for c in kept],
        F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("__place") / shards).cast("long").alias("slot"),
    )
