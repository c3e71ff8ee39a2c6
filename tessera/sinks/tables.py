"""Writing results as catalog tables and files.

Nothing here deletes data: a replaced table is pointed at a newly written
folder and the previous folder is left where it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Makes catalog table ``table`` hold ``df``, switching only after the write succeeded.

    The data is written to a new folder under ``root``; then an existing
    table is pointed at it (``ALTER TABLE ... SET LOCATION``, a metadata
    change) or a new external table is created over it. A failed job leaves
    the previous table readable. Returns the table as now stored.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{table.replace('.', '_')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return spark.table(table)


def create_table_if_absent(spark: SparkSession, table: str, ddl_columns: str, location: str | None = None) -> bool:
    """Creates a Parquet table when it does not exist; returns whether it was created."""
    if spark.catalog.tableExists(table):
        return False
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING parquet{where}")
    return True
