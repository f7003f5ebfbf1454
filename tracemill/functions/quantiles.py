"""Exact quantiles of groups of any size, interpolated linearly at rank p*(n-1) of the sorted values.

A sketch first brackets each wanted rank. Values between brackets are then only counted, so that just the few
inside a bracket are told apart and sorted. No task holds all values of a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The sketch misses a rank by one part in so many of the group's values at most.
ACCURACY = 10_000


def aggregate_with_quantiles(
    rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], *aggregates: Column, unit: float = 1.0
) -> DataFrame:
    """Per group the keys, the aggregates and each named quantile of ``value``, divided by ``unit``.

    Null values do not count; a group without others has null quantiles. Null keys form groups like any other.
    Aggregates that use the keys and ``value`` only let both passes read the same shuffled rows.
    """
    slack = 4 / ACCURACY
    bounds = [b for p in quantiles.values() for b in (max(p - slack, 0.0), min(p + slack, 1.0))]
    groups = rows.groupBy(*keys).agg(*aggregates, F.count(value).alias("__size"), F.percentile_approx(value, bounds, ACCURACY).alias("__bounds"))
    brackets = groups.select(*[F.col(k).alias(f"__{k}") for k in keys], "__size", "__bounds")

    v = F.col(value)
    ranges = [(F.col("__bounds")[i], F.col("__bounds")[i + 1]) for i in range(0, len(bounds), 2)]
    # a bracket is narrower than one rank in a group of fewer values, which are told apart instead
    inside = reduce(Column.__or__, [v.between(low, high) for low, high in ranges], F.col("__size") <= ACCURACY)
    # a value outside all brackets counts as the end of the last one before it, and sorts first without one
    before = F.array_max(F.array(*[F.when(high < v, high) for _, high in ranges]))
    placed = rows.where(v.isNotNull()).join(brackets, _same(keys)).select(*keys, F.when(inside, v).otherwise(before).alias("__v"))
    counts = placed.groupBy(*keys, "__v").agg(F.count("*").alias("__n"))

    group = Window.partitionBy(*keys)
    upto = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*keys, "__v", F.sum("__n").over(upto).alias("__upto"), F.sum("__n").over(group).alias("__all"))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("__upto") > rank, F.col("__v")))

    picked = []
    for name, p in quantiles.items():
        rank = F.lit(p) * (F.col("__all") - 1)
        low, high = at(F.floor(rank)), at(F.ceil(rank))
        picked.append(((low + F.max(rank - F.floor(rank)) * (high - low)) / unit).alias(name))
    found = ranked.groupBy(*keys).agg(*picked)
    found = found.select(*[F.col(k).alias(f"__{k}") for k in keys], *quantiles)
    return groups.join(found, _same(keys), "left").drop("__size", "__bounds", *[f"__{k}" for k in keys])


def _same(keys: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys], F.lit(True))
