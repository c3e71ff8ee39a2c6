"""Package order jobs: joining scanned orders to the package catalogue.

``package_base`` holds package orders scanned from a row-keyed table (family
``info``, all strings) and ``package_detail`` the catalogue from the
warehouse. Many orders share a ``detailid`` and one id can be very hot, so
each side is reduced to one row per join key before the join: the join then
sees at most one row per key and per side, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_timestamp_ntz
from tessera.operators.cells import TableMapping, cells_to_rows, rows_to_cells
from tessera.session import fresh_folder
from tessera.sinks.tables import replace_table
from tessera.sources.tables import read_table

BASE = "package_base"
DETAIL = "package_detail"
BASE_FIELDS = [
    "dataprovince", "citycode", "nettype", "paymenttype", "publishstatus", "releasechannel", "starttimes", "endtimes",
]
DETAIL_FIELDS = ["productname", "productcode", "packagecode", "packagename", "flowkinds", "efficways", "tariffcode"]
RESULT_COLUMNS = ["id", *BASE_FIELDS, *DETAIL_FIELDS]
RESULT_MAPPING = TableMapping(key="id", columns={c: ("info", c, "text") for c in BASE_FIELDS + DETAIL_FIELDS})


def enriched_packages(base: DataFrame, detail: DataFrame) -> DataFrame:
    """One joined row per package id (the detail id), picked whole among the distinct joined rows.

    The pick is the greatest row in column order. Because the base columns come
    first, that row is the greatest base variant of the id joined with its
    greatest catalogue variant, so both sides are reduced per id before the
    join.
    """
    base_best = (
        base.where(F.col("detailid").isNotNull())
        .groupBy(F.col("detailid").alias("id"))
        .agg(F.max(F.struct(*BASE_FIELDS)).alias("b"))
    )
    detail_best = detail.groupBy("id").agg(F.max(F.struct(*DETAIL_FIELDS)).alias("d"))
    joined = base_best.join(detail_best, "id")
    return joined.select("id", *[F.col(f"b.{c}").alias(c) for c in BASE_FIELDS], *[F.col(f"d.{c}").alias(c) for c in DETAIL_FIELDS])


def package_enrichment(spark: SparkSession, data_dir: str, table: str = "package_result", root: str | None = None) -> DataFrame:
    """Builds the enriched package table and replaces the result table keyed by id (family info).

    The result is written as cells, one row key per id, and the table is
    swapped only after the new cells are written. Returns the table decoded
    back to named columns.
    """
    base = read_table(spark, data_dir, BASE)
    detail = read_table(spark, data_dir, DETAIL)
    result = enriched_packages(base, detail)
    marked = result.withColumn("present", F.lit(""))  # an id whose other columns are all null still gets a cell
    cells = rows_to_cells(marked, "id", "info", [*BASE_FIELDS, *DETAIL_FIELDS, "present"])
    stored = replace_table(cells, table, root or fresh_folder(spark, "package-result"))
    return cells_to_rows(stored.withColumn("version", F.lit(0)), RESULT_MAPPING, resolve=False).select(*RESULT_COLUMNS)


PACKAGE_LISTING_SQL = """
SELECT DISTINCT '1004' AS tag,
       b.dataprovince, b.citycode, b.nettype, b.paymenttype, b.publishstatus, b.releasechannel,
       b.starttimes, b.endtimes,
       d.productname, d.productcode, d.packagecode, d.packagename, d.flowkinds, d.efficways, d.tariffcode
FROM (SELECT DISTINCT detailid, dataprovince, citycode, nettype, paymenttype, publishstatus, releasechannel, starttimes, endtimes
      FROM package_base) b
JOIN (SELECT DISTINCT id, productname, productcode, packagecode, packagename, flowkinds, efficways, tariffcode
      FROM package_detail) d ON b.detailid = d.id
"""


def package_listing_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The package join in SQL over registered views, listing distinct rows tagged '1004'."""
    read_table(spark, data_dir, BASE).createOrReplaceTempView("package_base")
    read_table(spark, data_dir, DETAIL).createOrReplaceTempView("package_detail")
    return spark.sql(PACKAGE_LISTING_SQL)


PROFILE_COLUMNS = [
    "bz", "detailid", "creator", "create_time", "province_code", "status", "order_number", "dataprovince", "citycode",
    "nettype", "paymenttype", "sequenceid", "publishstatus", "releasechannel", "updateload", "starttimes", "endtimes",
]


def package_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct package rows once the id is dropped, with how many orders share each."""
    base = read_table(spark, data_dir, BASE)
    return base.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


PACKAGE_DISTINCT_PROFILES_SQL = f"""
SELECT {", ".join(PROFILE_COLUMNS)}, COUNT(*) AS n FROM package_base GROUP BY ALL
"""


def package_orphan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package orders whose detail id is null or names no catalogue entry."""
    base = read_table(spark, data_dir, BASE).select("id", "detailid")
    detail_ids = read_table(spark, data_dir, DETAIL).select(F.col("id").alias("detailid"))
    orphans = base.join(detail_ids, "detailid", "left_anti")
    return orphans.select(
        "id",
        "detailid",
        F.when(F.col("detailid").isNull(), F.lit("null_detail")).otherwise(F.lit("unknown_detail")).alias("reason"),
    )


PACKAGE_ORPHAN_DETAILS_SQL = """
SELECT id, detailid, CASE WHEN detailid IS NULL THEN 'null_detail' ELSE 'unknown_detail' END AS reason
FROM package_base b
WHERE detailid IS NULL OR NOT EXISTS (SELECT 1 FROM package_detail d WHERE d.id = b.detailid)
"""

DETAIL_COLUMNS = ["id", *DETAIL_FIELDS]


def package_detail_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids that appear with two or more distinct rows (nulls compare equal)."""
    detail = read_table(spark, data_dir, DETAIL)
    per_variant = detail.groupBy(*DETAIL_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_id = per_variant.groupBy("id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("c").cast("bigint").alias("rows")
    )
    return per_id.where(F.col("variants") >= 2)


PACKAGE_DETAIL_CONFLICTS_SQL = f"""
SELECT id, COUNT(*) AS variants, CAST(SUM(c) AS BIGINT) AS rows FROM (
  SELECT {", ".join(DETAIL_COLUMNS)}, COUNT(*) AS c FROM package_detail GROUP BY ALL) v
GROUP BY id HAVING COUNT(*) >= 2
"""


def daily_orders(base: DataFrame, detail: DataFrame) -> DataFrame:
    """(id, day, orders, provinces) for every catalogue package and every day on which anything was ordered.

    Packages and days without orders stay, with zeros. Orders are counted per
    package and day before they meet the grid of both; the days, at most one
    for each date there is, go to every package as one array.
    """
    created = parse_timestamp_ntz(F.col("create_time"), "yyyy-MM-dd HH:mm:ss")
    dated = base.select(F.col("detailid").alias("id"), created.cast("date").alias("day"), "dataprovince").where("day is not null")
    provinces = dated.groupBy("id", "day", "dataprovince").agg(F.count("*").alias("n"))
    counts = provinces.groupBy("id", "day").agg(F.sum("n").alias("orders"), F.count("dataprovince").alias("provinces"))
    days = provinces.agg(F.collect_set("day").alias("days"))
    grid = detail.select("id").distinct().join(F.broadcast(days)).select("id", F.explode("days").alias("day"))
    none = F.lit(0).cast("long")
    return counts.join(grid, ["id", "day"], "right").select("id", "day", F.coalesce("orders", none).alias("orders"), F.coalesce("provinces", none).alias("provinces"))


def package_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and ordering provinces of every catalogue package on every day, zeros included."""
    return daily_orders(read_table(spark, data_dir, BASE), read_table(spark, data_dir, DETAIL))


PACKAGE_DAILY_ORDERS_SQL = """
WITH o AS (
  SELECT detailid, dataprovince, CAST(TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM package_base
  WHERE regexp_full_match(create_time, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}')),
g AS (SELECT * FROM (SELECT DISTINCT id FROM package_detail) d, (SELECT DISTINCT day FROM o WHERE day IS NOT NULL) t)
SELECT g.id, g.day, COUNT(o.day) AS orders, COUNT(DISTINCT o.dataprovince) AS provinces
FROM o RIGHT JOIN g ON o.detailid = g.id AND o.day = g.day GROUP BY g.id, g.day
"""
