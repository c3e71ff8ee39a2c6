"""Audit of the stored sensor table against the raw sensor files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binary import double_from_bytes
from tessera.operators.cells import current_cells, day_key
from tessera.plans.sensor_lines import MEASURES, parse_sensor_lines
from tessera.session import fresh_folder
from tessera.sources.tables import read_for_parsing, read_table
from tessera.streaming.sensors import family_cells, latest_readings, readings

CASES = ["equal", "different", "only_in_files", "only_stored"]


def compared_values(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """``(row_key, qualifier, in_files, stored, finding)`` for every measure that ``lines`` should have left or that ``cells`` holds.

    Whole readings are joined and only then taken apart into their measures, so
    that a reading crosses the network as one row. A stored value that is not
    eight bytes long is present but differs from every number.
    """
    expected = latest_readings(readings(parse_sensor_lines(lines)))
    held = current_cells(cells.where((F.col("family") == "data") & F.col("qualifier").isin(MEASURES)), ["row_key", "qualifier"])
    values = held.select("row_key", "qualifier", double_from_bytes("value").alias("value")).repartition("row_key")
    stored = values.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("store"))
    both = expected.join(stored, "row_key", "full").withColumn("is_in_files", F.col("data").isNotNull())
    measures = family_cells(both, "is_in_files", "store").where("family = 'data'").select(
        "row_key", "qualifier", "is_in_files", F.coalesce(F.map_contains_key("store", F.col("qualifier")), F.lit(False)).alias("is_stored"),
        F.col("value").alias("in_files"), F.col("store")[F.col("qualifier")].alias("stored"),
    )
    finding = (
        F.when(~F.col("is_stored"), "only_in_files")
        .when(~F.col("is_in_files"), "only_stored")
        .when(F.col("in_files") == F.col("stored"), "equal")
        .otherwise("different")
    )
    return measures.where("is_in_files or is_stored").select("row_key", "qualifier", "in_files", "stored", finding.alias("finding"))


def reconcile(lines: DataFrame, cells: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Compares the measures that ``lines`` should have left with those that ``cells`` holds.

    Returns the number of values per day and case, and the single missing or
    differing values ``(day_key, row_key, qualifier, in_files, stored, finding)``.
    Both are read from one table written to ``folder``, in which equal values
    keep nothing but their day.
    """
    kept = ["row_key", "qualifier", "in_files", "stored"]
    compared_values(lines, cells).select(
        day_key("row_key").alias("day_key"), *[F.when(F.col("finding") != "equal", F.col(c)).alias(c) for c in kept], "finding"
    ).write.parquet(folder)
    written = lines.sparkSession.read.parquet(folder)
    counts = written.groupBy("day_key").agg(*[F.count_if(F.col("finding") == case).alias(case) for case in CASES])
    return counts, written.where("finding <> 'equal'")


def sensor_store_reconciliation(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Equal, differing and missing values of the stored sensor table per sensor and day."""
    lines, cells = read_for_parsing(spark, data_dir, "sensor_lines"), read_table(spark, data_dir, "sensor_cells")
    counts, _ = reconcile(lines, cells, folder or fresh_folder(spark, "sensor-audit"))
    return counts
