"""Small relational building blocks that are more than one Spark call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AGGREGATES = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "stddev": F.stddev_samp,
    "stddev_pop": F.stddev_pop,
    "variance": F.var_samp,
    "first": F.first,
}


def aggregate_spec(df: DataFrame, group_cols: list[str], spec: list[tuple[str, str]]) -> DataFrame:
    """Aggregates from ``(column, function)`` pairs; a column may appear several times.

    A list is used rather than a dict so repeated columns survive. Output
    columns are named ``<column>_<function>``.
    """
    exprs = [_AGGREGATES[fn](F.col(c)).alias(f"{c}_{fn}") for c, fn in spec]
    return df.groupBy(*group_cols).agg(*exprs)


def with_label(df: DataFrame, name: str, template: str, *cols: str) -> DataFrame:
    """Adds a text label; null values print as 'null'."""
    args = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return df.withColumn(name, F.format_string(template, *args))
