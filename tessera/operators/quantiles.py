"""Exact medians and percentiles of groups of any size.

Equal values are counted before they are ordered, and the order is spread over
range buckets, so that no task holds all values of a large group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import running_sums


def _half(n: Column) -> Column:
    return F.call_function("div", n, F.lit(2))


def values_at_ranks(counts: DataFrame, by: list[str], value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """``by`` and one column per name in ``ranks``: the value at that place of the group's ascending order.

    ``counts`` has one row per group and distinct value, and ``n``, the number
    of its repeats. A rank gets the group's number of values and gives a place
    from 0. Null values are left out; null keys form groups like any other,
    which is why a group travels as one struct: joins drop null keys.
    """
    rows = counts.where(F.col(value).isNotNull()).select(F.struct(*by).alias("_group"), value, "n")
    placed = running_sums(rows, ["_group"], [value], {"_before": F.col("n")})
    sizes = placed.groupBy("_group").agg(F.sum("n").alias("_all"))
    at = lambda place: F.when((F.col("_before") <= place) & (place < F.col("_before") + F.col("n")), F.col(value))
    found = placed.join(sizes, "_group").groupBy("_group").agg(*[F.max(at(rank(F.col("_all")))).alias(name) for name, rank in ranks.items()])
    return found.select("_group.*", *ranks)


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Place of the least value that at least ``percent`` percent of the group do not exceed."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100)) - 1


def medians(rows: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """``by`` and ``name``, the median of ``value``: the mean of the two middle values where their number is even."""
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    middle = values_at_ranks(counts, by, value, {"_low": lambda n: _half(n - 1), "_high": _half})
    return middle.select(*by, ((F.col("_low") + F.col("_high")) / 2).alias(name))
