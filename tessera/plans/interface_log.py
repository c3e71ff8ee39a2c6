"""Jobs over the day-partitioned service-interface log (46 text columns).

``interface_log`` is keyed by ``trans_id`` and partitioned by ``dt``
(``yyyyMMdd``). Rows may repeat verbatim, land in a later partition than
their ``query_time`` day, and carry long opaque ``json`` text.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_timestamp_ntz
from tessera.functions.digest import row_digest
from tessera.operators.cells import rows_to_cells
from tessera.operators.quantiles import percentile_rank, values_at_ranks
from tessera.session import cut_lineage, fresh_folder
from tessera.sources.tables import read_table, table_path

LOG = "interface_log"
LOG_COLUMNS = [
    "trans_id", "auto_id", "bss_id", "user_mobile", "province_id", "city_id", "net_id", "pay_id", "brand_id",
    "provider_key", "version", "interface_id", "interface_name", "interface_type", "result", "fail_reson",
    "response_code", "query_time", "change_type", "cur_package_id", "cur_package_name", "cur_package_type",
    "cur_product_id", "new_package_id", "new_package_name", "new_package_type", "new_product_type", "operate_type",
    "commit_type", "is_reback", "effect_type", "user_ip", "location", "wi", "sourceid", "access_sys", "json",
    "remark1", "remark2", "remark3", "remark4", "remark5", "bizend_time", "biz_hostip", "biz_process", "dt",
]
PAYLOAD_COLUMNS = LOG_COLUMNS[1:]


def day_partition(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Rows of one ``dt`` partition; on partitioned storage the filter prunes folders, else row groups."""
    return read_table(spark, data_dir, LOG).where(F.col("dt") == F.lit(day))


def day_cells(day_rows: DataFrame) -> DataFrame:
    """Cells of family 'info' keyed by trans_id, one whole source row per trans_id.

    Verbatim repeats collapse, and when rows of one trans_id disagree every
    cell comes from the same row (the greatest in column order). Columns are
    bound by name; a null value writes no cell, an empty string does.
    """
    one_row = day_rows.groupBy("trans_id").agg(F.max(F.struct(*PAYLOAD_COLUMNS)).alias("r"))
    flat = one_row.select("trans_id", *[F.col(f"r.{c}").alias(c) for c in PAYLOAD_COLUMNS])
    return rows_to_cells(flat, "trans_id", "info", PAYLOAD_COLUMNS)


def interface_day_export(spark: SparkSession, data_dir: str, day: str = "20240315", out_path: str | None = None, files: int | None = None) -> DataFrame:
    """Copies one day of the log into a fresh cell table sorted by row key for a bulk load."""
    out = out_path or fresh_folder(spark, f"interface-{day}")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = day_cells(day_partition(spark, data_dir, day))
    (
        cells.repartitionByRange(n, "row_key")
        .sortWithinPartitions("row_key", "family", "qualifier")
        .write.mode("errorifexists")
        .parquet(out)
    )
    return spark.read.parquet(out)


def calls_by_name_sql(path: str) -> str:
    """Calls and failures per day and interface name, querying the Parquet file by path.

    Verbatim repeats are removed on a digest of the whole row plus the three
    reported columns, so the long ``json`` text never crosses a shuffle.
    """
    return f"""
SELECT dt, interface_name, COUNT(*) AS calls, COUNT_IF(result = '1') AS failures
FROM (SELECT DISTINCT dt, interface_name, result,
                      unhex(sha2(to_json(struct(*), map('ignoreNullFields', 'false')), 256)) AS row_digest
      FROM parquet.`{path}`) t
GROUP BY dt, interface_name
"""


def interface_calls_by_name_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL straight over the log file (no registered table), verbatim repeats removed."""
    return spark.sql(calls_by_name_sql(table_path(data_dir, LOG)))


INTERFACE_CALLS_BY_NAME_SQL = """
SELECT dt, interface_name, COUNT(*) AS calls, CAST(SUM(CASE WHEN result = '1' THEN 1 ELSE 0 END) AS BIGINT) AS failures
FROM (SELECT DISTINCT * FROM interface_log) t
GROUP BY dt, interface_name
"""

STR_TO_DATE_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION str_to_date(text STRING, pattern STRING)
RETURNS TIMESTAMP_NTZ
RETURN CASE WHEN try_to_timestamp(text, pattern) IS NULL THEN NULL ELSE to_timestamp_ntz(text, pattern) END
"""


def register_str_to_date(spark: SparkSession) -> None:
    """Registers ``str_to_date(text, pattern)``: a zone-free timestamp, null when the text does not match."""
    spark.sql(STR_TO_DATE_DDL)


def interface_query_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query time and partition day of every log row parsed through the session SQL function."""
    register_str_to_date(spark)
    read_table(spark, data_dir, LOG).select("trans_id", "query_time", "dt").createOrReplaceTempView("interface_log_dates")
    return spark.sql(
        """
        SELECT trans_id, query_ts, partition_day,
               CASE WHEN query_ts IS NULL OR partition_day IS NULL THEN NULL
                    ELSE CAST(query_ts AS DATE) <> partition_day END AS late
        FROM (SELECT trans_id,
                     str_to_date(query_time, 'yyyy-MM-dd HH:mm:ss') AS query_ts,
                     CAST(str_to_date(dt, 'yyyyMMdd') AS DATE) AS partition_day
              FROM interface_log_dates) t
        """
    )


INTERFACE_QUERY_DATES_SQL = """
SELECT trans_id, query_ts, partition_day,
       CASE WHEN query_ts IS NULL OR partition_day IS NULL THEN NULL
            ELSE CAST(query_ts AS DATE) <> partition_day END AS late
FROM (SELECT trans_id,
             TRY_STRPTIME(query_time, '%Y-%m-%d %H:%M:%S') AS query_ts,
             CAST(TRY_STRPTIME(dt, '%Y%m%d') AS DATE) AS partition_day
      FROM interface_log) t
"""


def write_partition_batches(df: DataFrame, folder: str, batch_size: int = 500) -> None:
    """Writes every partition's rows to the new ``folder`` in buffered batches, one JSON line each.

    A line holds up to ``batch_size`` rows in ``records``, ready to be sent to
    a store as one pipelined request. Spark writes the files, so they reach
    any shared storage, and a retried task adds nothing.
    """
    fields = df.schema.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, batch_size - rows)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                rows += part.num_rows
                if rows == batch_size:
                    yield _one_row(waiting)
                    waiting, rows = [], 0
        if waiting:
            yield _one_row(waiting)

    df.mapInArrow(pack, f"records array<{fields}>").write.json(folder)


def _one_row(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks().to_struct_array().combine_chunks()
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], ["records"])


def interface_day_to_store(spark: SparkSession, data_dir: str, day: str = "20240315", folder: str | None = None, batch_size: int = 500) -> DataFrame:
    """Writes one day of the log, as one key with its non-null fields per row, in buffered per-partition batches.

    Returns what the store received, read back as ``(row_key, qualifier, value)``.
    """
    target = folder or fresh_folder(spark, f"interface-store-{day}")
    cells = day_cells(day_partition(spark, data_dir, day))
    records = cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("fields"))
    write_partition_batches(records, target, batch_size)
    sent = spark.read.schema("records array<struct<row_key:string,fields:map<string,string>>>").json(target)
    return sent.select(F.inline("records")).select("row_key", F.explode("fields").alias("qualifier", "value"))


def interface_failure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls per interface name and response code, verbatim repeats removed."""
    log = read_table(spark, data_dir, LOG)
    failed = log.where(F.col("result") == "1").select(
        "interface_name", "response_code", row_digest(*LOG_COLUMNS).alias("_row")
    )
    once = failed.dropDuplicates(["interface_name", "response_code", "_row"])
    return once.groupBy("interface_name", "response_code").agg(F.count(F.lit(1)).alias("failures"))


INTERFACE_FAILURE_CODES_SQL = """
SELECT interface_name, response_code, COUNT(*) AS failures
FROM (SELECT DISTINCT * FROM interface_log) t WHERE result = '1'
GROUP BY interface_name, response_code
"""


def interface_partition_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition day, how many were queried on another day, and the largest lag in days.

    A row is late when the day of its ``query_time`` differs from its ``dt``
    partition; rows whose dates do not parse count as rows but not as late.
    """
    log = read_table(spark, data_dir, LOG).select("dt", "query_time")
    day = F.to_date(parse_timestamp_ntz(F.col("query_time"), "yyyy-MM-dd HH:mm:ss"))
    partition_day = F.try_to_date(F.col("dt"), "yyyyMMdd")
    lag = F.datediff(partition_day, day)
    return log.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag != 0).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


INTERFACE_PARTITION_LATENESS_SQL = """
SELECT dt, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag <> 0) AS late_rows,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM (SELECT dt, datediff('day', CAST(TRY_STRPTIME(query_time, '%Y-%m-%d %H:%M:%S') AS DATE),
                          CAST(TRY_STRPTIME(dt, '%Y%m%d') AS DATE)) AS lag
      FROM interface_log) t
GROUP BY dt
"""


def interface_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response times in seconds that half, 95 % and 99 % of the calls keep, per partition day and interface name.

    Verbatim repeats count once. A call is untimed when one of its times is
    missing or unreadable, or when it ends before it starts.
    """
    time = lambda name: parse_timestamp_ntz(F.col(name), "yyyy-MM-dd HH:mm:ss")
    seconds = (time("bizend_time") - time("query_time")).cast("interval second").cast("bigint")
    calls = read_table(spark, data_dir, LOG).select(
        "dt", "interface_name", F.when(seconds >= 0, seconds).alias("seconds"), row_digest(*LOG_COLUMNS).alias("_row")
    )
    counts = cut_lineage(calls.distinct().groupBy("dt", "interface_name", "seconds").agg(F.count(F.lit(1)).alias("n")))
    number = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    totals = counts.groupBy("dt", "interface_name").agg(
        number(F.col("seconds").isNotNull()).alias("timed"), number(F.col("seconds").isNull()).alias("untimed"), F.max("seconds").alias("max_s")
    )
    kept = values_at_ranks(counts, ["dt", "interface_name"], "seconds", {f"p{p}_s": percentile_rank(p) for p in (50, 95, 99)})
    same = (totals["dt"] == kept["dt"]) & totals["interface_name"].eqNullSafe(kept["interface_name"])
    return totals.join(kept, same, "left").select(totals["dt"], totals["interface_name"], "timed", "untimed", "p50_s", "p95_s", "p99_s", "max_s")


INTERFACE_RESPONSE_TIMES_SQL = """
WITH calls AS (
  SELECT dt, interface_name, datediff('second', TRY_STRPTIME(query_time, '%Y-%m-%d %H:%M:%S'),
                                      TRY_STRPTIME(bizend_time, '%Y-%m-%d %H:%M:%S')) AS s
  FROM (SELECT DISTINCT * FROM interface_log) t
)
SELECT dt, interface_name, COUNT(*) FILTER (WHERE s >= 0) AS timed, COUNT(*) FILTER (WHERE s IS NULL OR s < 0) AS untimed,
       quantile_disc(s, 0.5) FILTER (WHERE s >= 0) AS p50_s, quantile_disc(s, 0.95) FILTER (WHERE s >= 0) AS p95_s,
       quantile_disc(s, 0.99) FILTER (WHERE s >= 0) AS p99_s, MAX(s) FILTER (WHERE s >= 0) AS max_s
FROM calls GROUP BY dt, interface_name
"""
