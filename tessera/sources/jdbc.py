"""Relational databases through JDBC: partitioned reads and batched writes.

Reads split the table on a numeric column into ``partitions`` ranges that run
as parallel queries; writes go out in batches of ``batch_size`` rows per
partition inside each task's transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None, batch_size: int = 1000, column_types: str | None = None) -> None:
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if column_types:
        props["createTableColumnTypes"] = column_types
    df.write.jdbc(url, table, mode=mode, properties=props)
