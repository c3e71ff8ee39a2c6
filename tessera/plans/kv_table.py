"""Key/value warehouse table jobs over Ctrl-A-delimited text lines.

``kv_lines(file_name, line_no, line)`` holds lines ``KEY\\x01VALUE``. Loading
gives ``key int`` when field 0 is an optional minus sign and digits (fitting
32 bits), else null, and ``value`` = field 1, null when the line has no
delimiter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import field
from tessera.operators.ordering import global_row_numbers
from tessera.operators.relational import with_label
from tessera.session import fresh_folder
from tessera.sinks.tables import create_table_if_absent
from tessera.sources.tables import read_table

LINES = "kv_lines"
DELIMITER = "\x01"


def loaded_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(key int, value string)`` of every line, repeats kept, plus any ``keep`` columns."""
    parts = F.split(F.col("line"), DELIMITER, -1)
    key_text = field(parts, 0)
    key = F.when(key_text.rlike(r"^-?[0-9]+\z"), key_text.try_cast("int"))
    return lines.select(*(keep or []), key.alias("key"), field(parts, 1).alias("value"))


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_rows(read_table(spark, data_dir, LINES))


def load_into_table(spark: SparkSession, lines: DataFrame, table: str, location: str | None = None) -> int:
    """Creates ``table`` if absent and appends the loaded lines; returns the appended row count.

    The count is observed while writing, not by a second scan. A rerun
    appends the same rows again.
    """
    create_table_if_absent(spark, table, "key INT, value STRING", location)
    obs = Observation("kv_load")
    loaded_rows(lines).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(table)
    return int(obs.get["rows"])


def kv_table_load(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Loads the key/value lines once into a new warehouse table and returns its rows."""
    name = table or f"kv_{uuid.uuid4().hex[:12]}"
    load_into_table(spark, read_table(spark, data_dir, LINES), name, location or fresh_folder(spark, name))
    return spark.table(name)


KV_LOADED_SQL = """
SELECT CASE WHEN regexp_matches(split_part(line, chr(1), 1), '^-?[0-9]+$')
            THEN TRY_CAST(split_part(line, chr(1), 1) AS INTEGER) END AS key,
       CASE WHEN strpos(line, chr(1)) > 0 THEN string_split(line, chr(1))[2] END AS value
FROM kv_lines
"""

KV_TABLE_LOAD_SQL = KV_LOADED_SQL


def kv_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows per key, unknown keys as one null group."""
    return _loaded(spark, data_dir).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


KV_KEY_COUNTS_SQL = f"SELECT key, COUNT(*) AS n FROM ({KV_LOADED_SQL}) t GROUP BY key"


def kv_join_records(spark: SparkSession, data_dir: str, low: int = 1, high: int = 100) -> DataFrame:
    """Records with keys ``low..high`` and value 'val_<key>' inner-joined to the loaded rows."""
    records = spark.range(low, high + 1).select(
        F.col("id").cast("int").alias("r_key"), F.concat(F.lit("val_"), F.col("id").cast("string")).alias("r_value")
    )
    loaded = _loaded(spark, data_dir).select(F.col("key").alias("s_key"), F.col("value").alias("s_value"))
    return records.join(loaded, records.r_key == loaded.s_key).select("r_key", "r_value", "s_key", "s_value")


KV_JOIN_RECORDS_SQL = f"""
SELECT CAST(r.k AS INTEGER) AS r_key, 'val_' || CAST(r.k AS VARCHAR) AS r_value, s.key AS s_key, s.value AS s_value
FROM range(1, 101) r(k) JOIN ({KV_LOADED_SQL}) s ON r.k = s.key
"""


def kv_small_keys_sorted(spark: SparkSession, data_dir: str, below: int = 10) -> DataFrame:
    """Loaded rows with key below ``below``, labelled 'Key: k, Value: v' and ordered by key.

    Rows of one key are further ordered by their line position, so the range
    partitioning of the sort can split a very frequent key across tasks.
    """
    lines = read_table(spark, data_dir, LINES)
    rows = loaded_rows(lines, ["file_name", "line_no"]).where(F.col("key") < below)
    labelled = with_label(rows, "label", "Key: %s, Value: %s", "key", "value")
    return labelled.orderBy("key", "file_name", "line_no").select("key", "value", "label")


KV_SMALL_KEYS_SORTED_SQL = f"""
SELECT key, value, 'Key: ' || CAST(key AS VARCHAR) || ', Value: ' || COALESCE(value, 'null') AS label
FROM ({KV_LOADED_SQL}) t WHERE key < 10 ORDER BY key
"""


def string_schema(names: list[str]) -> T.StructType:
    """All-nullable string schema built at run time from column names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def apply_string_schema(lines: DataFrame, names: list[str], keep: list[str] | None = None) -> DataFrame:
    """Splits each line on Ctrl-A and binds field i to ``names[i]`` (null when missing)."""
    schema = string_schema(names)
    parts = F.split(F.col("line"), DELIMITER, -1)
    cols = [field(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return lines.select(*(keep or []), *cols)


def kv_lines_as_strings(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Every key/value line bound to an all-string schema built from ``names``."""
    return apply_string_schema(read_table(spark, data_dir, LINES), names or ["key", "value"], ["file_name", "line_no"])


KV_LINES_AS_STRINGS_SQL = """
SELECT file_name, line_no, string_split(line, chr(1))[1] AS key,
       CASE WHEN strpos(line, chr(1)) > 0 THEN string_split(line, chr(1))[2] END AS value
FROM kv_lines
"""


def ranking_from_lines(lines: DataFrame) -> DataFrame:
    """Second-column values scored by their last 1-based position in (file name, line number) order."""
    numbered = global_row_numbers(lines.select("file_name", "line_no", "line"), ["file_name", "line_no"], "position")
    members = numbered.select(field(F.split("line", DELIMITER, -1), 1).alias("member"), "position")
    return members.where(F.col("member").isNotNull()).groupBy("member").agg(F.max("position").alias("score"))


def table_to_ranking(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Publishes the key/value lines as a ranking written sorted by score."""
    out = out_path or fresh_folder(spark, "ranking")
    ranking_from_lines(read_table(spark, data_dir, LINES)).orderBy("score", "member").write.mode(
        "errorifexists"
    ).parquet(out)
    return spark.read.parquet(out)


TABLE_TO_RANKING_SQL = """
SELECT string_split(line, chr(1))[2] AS member, MAX(pos) AS score
FROM (SELECT line, ROW_NUMBER() OVER (ORDER BY file_name, line_no) AS pos FROM kv_lines) t
WHERE strpos(line, chr(1)) > 0
GROUP BY 1
"""
