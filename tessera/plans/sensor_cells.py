"""Jobs over the stored sensor table in cell form.

``sensor_cells(row_key, family, qualifier, value, version)`` holds one row per
stored cell version. Reading keys are ``RESID_M/d/yy H:mm``; family ``data``
holds six measures and family ``alert`` a low-pressure ``psi``. Values are
8-byte big-endian doubles (a few have a bad width and decode as null).

Every job filters families, qualifiers and key ranges first, so the
predicates reach the Parquet scan, then resolves the newest version of each
cell with one keyed aggregation before any statistics are taken.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binary import double_from_bytes, double_to_bytes, hex_lower
from tessera.functions.text import field
from tessera.operators.cells import (
    CellStore,
    TableMapping,
    cells_to_rows,
    changed_cells,
    current_cells,
    day_key,
    key_range,
)
from tessera.session import fresh_folder
from tessera.sources.tables import read_table

CELLS = "sensor_cells"
MEASURES = ["hz", "disp", "flo", "sedPPM", "psi", "chlPPM"]

SENSOR_MAPPING = TableMapping(
    key="row_key",
    columns={**{m: ("data", m, "double") for m in MEASURES}, "alert_psi": ("alert", "psi", "double")},
)


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CELLS)


def _hex_cells(df: DataFrame) -> DataFrame:
    return df.select("row_key", "family", "qualifier", hex_lower("value").alias("value_hex"), "version")


def sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per reading key: the six current data measures and the current alert psi."""
    return cells_to_rows(_cells(spark, data_dir), SENSOR_MAPPING)


def scan_key_range(spark: SparkSession, data_dir: str, start: str = "TANKFIELD_3/10/24", stop: str = "TANKFIELD_3/11/24") -> DataFrame:
    """Stored cells with ``start <= row_key < stop`` in byte order, every version as stored."""
    return _hex_cells(key_range(_cells(spark, data_dir), start, stop))


def scan_alert_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a current alert:psi cell, read from the alert family only."""
    cells = _cells(spark, data_dir).where((F.col("family") == "alert") & (F.col("qualifier") == "psi"))
    current = current_cells(cells, ["row_key"])
    return current.select("row_key", double_from_bytes("value").alias("alert_psi"))


def scan_psi_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current data:psi of every reading key, read from that one column."""
    cells = _cells(spark, data_dir).where((F.col("family") == "data") & (F.col("qualifier") == "psi"))
    current = current_cells(cells, ["row_key"])
    return current.select("row_key", double_from_bytes("value").alias("psi"))


def reading_keys_from_lines(lines: DataFrame) -> DataFrame:
    """``field1_field2 field3`` of every line with at least three comma-separated fields."""
    parts = F.split("line", ",", -1)
    keyed = lines.select(parts.alias("p")).where(F.size("p") >= 3)
    return keyed.select(F.concat(field("p", 0), F.lit("_"), field("p", 1), F.lit(" "), field("p", 2)).alias("row_key"))


def get_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored cells of the reading keys named by the incoming sensor lines.

    A left semi join fetches each stored row once however often its key is
    named, so the key set needs no separate distinct.
    """
    keys = reading_keys_from_lines(read_table(spark, data_dir, "sensor_lines"))
    return _hex_cells(_cells(spark, data_dir).join(keys, "row_key", "left_semi"))


def decode_binary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored cell with its byte width and its value read as a big-endian double."""
    cells = _cells(spark, data_dir)
    return cells.select(
        "row_key",
        "family",
        "qualifier",
        "version",
        F.octet_length("value").alias("width"),
        double_from_bytes("value").alias("value_double"),
    )


def upsert_cells(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Writes the cell rows into an append-only store and reads the resolved table back, the newest version of each cell."""
    store = CellStore(spark, store_path or fresh_folder(spark, "cell-store"))
    store.append(_cells(spark, data_dir), batch_id=0)
    return _hex_cells(store.current())


def write_sorted_bulk(spark: SparkSession, data_dir: str, out_path: str | None = None, files: int | None = None) -> DataFrame:
    """Resolved cells written as key-ordered, range-partitioned files for a bulk load.

    Range partitioning on the row key gives each file one contiguous,
    non-overlapping key range; rows are sorted by key, family and qualifier
    within each file.
    """
    out = out_path or fresh_folder(spark, "bulk-export")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    resolved = _hex_cells(current_cells(_cells(spark, data_dir)))
    (
        resolved.repartitionByRange(n, "row_key")
        .sortWithinPartitions("row_key", "family", "qualifier")
        .write.mode("errorifexists")
        .parquet(out)
    )
    return spark.read.parquet(out)


def sensor_cells_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys, distinct cells and stored versions of the sensor table, in one row.

    Counted level by level (versions per cell, cells per key, then keys) so
    each step aggregates an already reduced table instead of three distinct
    counts over the raw rows.
    """
    per_cell = _cells(spark, data_dir).groupBy("row_key", "family", "qualifier").agg(F.count(F.lit(1)).alias("v"))
    per_key = per_cell.groupBy("row_key").agg(F.count(F.lit(1)).alias("c"), F.sum("v").alias("v"))
    return per_key.agg(
        F.count(F.lit(1)).alias("row_keys"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("versions"),
    )


SENSOR_CELLS_ROW_COUNT_SQL = """
SELECT (SELECT COUNT(DISTINCT row_key) FROM sensor_cells) AS row_keys,
       (SELECT COUNT(*) FROM (SELECT DISTINCT row_key, family, qualifier FROM sensor_cells)) AS cells,
       (SELECT COUNT(*) FROM sensor_cells) AS versions
"""


def _current_data(cells: DataFrame, qualifiers: list[str] | None = None) -> DataFrame:
    """Current data cells with their decoded double and the day key."""
    scoped = cells.where(F.col("family") == "data")
    if qualifiers:
        scoped = scoped.where(F.col("qualifier").isin(qualifiers))
    current = current_cells(scoped.select("row_key", "qualifier", "value", "version"), ["row_key", "qualifier"])
    return current.select(
        "row_key", "qualifier", double_from_bytes("value").alias("v"), day_key("row_key").alias("day_key")
    )


def daily_stats(cells: DataFrame) -> DataFrame:
    """Max, min and mean of each measure per sensor-day over the current data cells."""
    current = _current_data(cells)
    aggs = []
    for m in MEASURES:
        v = F.when(F.col("qualifier") == m, F.col("v"))
        aggs += [F.max(v).alias(f"{m}max"), F.min(v).alias(f"{m}min"), F.avg(v).alias(f"{m}avg")]
    return current.groupBy("day_key").agg(*aggs)


def stats_to_cells(stats: DataFrame, key_col: str = "day_key", family: str = "stats") -> DataFrame:
    """Stats columns as binary double cells of one family (null stats write no cell).

    The columns are unpivoted first, so the byte encoding is one expression
    applied to one value column rather than one copy per stats column.
    """
    cols = [c for c in stats.columns if c != key_col]
    pairs = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("double").alias("v")) for c in cols])
    long_form = stats.select(F.col(key_col).alias("row_key"), F.inline(pairs)).where(F.col("v").isNotNull())
    return long_form.select("row_key", F.lit(family).alias("family"), "qualifier", double_to_bytes(F.col("v")).alias("value"))


def _write_back(spark: SparkSession, stats: DataFrame, store_path: str | None, purpose: str) -> DataFrame:
    """Writes the stats table once, appends its cells to a cell store, and returns the written table.

    The wide table is computed and written a single time; the stats cells are
    built from the written copy, so the aggregation never runs twice. A day
    whose statistics are all null keeps its row in the table although it
    writes no cell.
    """
    root = (store_path or fresh_folder(spark, purpose)).rstrip("/")
    stats.write.mode("errorifexists").parquet(f"{root}/table")
    written = spark.read.parquet(f"{root}/table")
    version = int(time.time() * 1000)
    CellStore(spark, f"{root}/cells").append(stats_to_cells(written), batch_id=version, version=version)
    return written


def sensor_daily_stats(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Daily max, min and mean of the six measures per sensor, written back as 18 stats cells per day."""
    return _write_back(spark, daily_stats(_cells(spark, data_dir)), store_path, "sensor-daily-stats")


def range_psi_stats(cells: DataFrame, start: str, stop: str) -> DataFrame:
    scoped = key_range(cells, start, stop)
    current = _current_data(scoped, ["psi"]).where(F.col("v").isNotNull())
    return current.groupBy("day_key").agg(
        F.max("v").alias("psimax"), F.min("v").alias("psimin"), F.avg("v").alias("psimean")
    )


def sensor_range_psi_stats(
    spark: SparkSession,
    data_dir: str,
    start: str = "TANKFIELD_3/10/24",
    stop: str = "TANKFIELD_3/11/24",
    store_path: str | None = None,
) -> DataFrame:
    """psi max, min and mean per sensor-day over a byte range of reading keys, written back as stats cells."""
    stats = range_psi_stats(_cells(spark, data_dir), start, stop)
    return _write_back(spark, stats, store_path, "sensor-range-stats")


def sensor_psi_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population standard deviation, max and min of current psi per sensor-day."""
    current = _current_data(_cells(spark, data_dir), ["psi"]).where(F.col("v").isNotNull())
    return current.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("stdev"),
        F.max("v").alias("max"),
        F.min("v").alias("min"),
    )


def sensor_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measure over current readings.

    Every one of the six measures gets a row; one without any value has
    count 0 and null statistics. The per-measure result has at most six
    rows, so it is broadcast to the measure list.
    """
    current = _current_data(_cells(spark, data_dir), MEASURES).where(F.col("v").isNotNull())
    stats = current.groupBy(F.col("qualifier").alias("measure")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    every_measure = spark.createDataFrame([(m,) for m in MEASURES], "measure string")
    return every_measure.join(F.broadcast(stats), "measure", "left").select(
        "measure", F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"), "mean", "stddev", "min", "max"
    )


def sensor_cell_changes(spark: SparkSession, data_dir: str, since: int = 1710028800000, until: int = 1710633600000) -> DataFrame:
    """Cells that appeared or changed between two instants in epoch milliseconds, values as lower-case hex.

    Merged into a copy of the store as it was at ``since``, they give every
    value that it holds at ``until``.
    """
    changed = changed_cells(_cells(spark, data_dir), since, until)
    return changed.select(
        "row_key", "family", "qualifier", hex_lower("old_value").alias("old_value_hex"), hex_lower("value").alias("value_hex"), "version"
    )


SENSOR_CELL_CHANGES_SQL = """
WITH ranked AS (
  SELECT *, version <= 1710028800000 AS early,
         ROW_NUMBER() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, hex(value) DESC) AS newest,
         ROW_NUMBER() OVER (PARTITION BY row_key, family, qualifier, version <= 1710028800000 ORDER BY version DESC, hex(value) DESC) AS newest_of_age
  FROM sensor_cells WHERE version <= 1710633600000
), before AS (SELECT * FROM ranked WHERE early AND newest_of_age = 1)
SELECT n.row_key, n.family, n.qualifier, lower(hex(o.value)) AS old_value_hex, lower(hex(n.value)) AS value_hex, n.version
FROM ranked n LEFT JOIN before o USING (row_key, family, qualifier)
WHERE n.newest = 1 AND o.value IS DISTINCT FROM n.value
"""
