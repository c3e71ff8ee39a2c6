"""People jobs over JSON lines.

``people_lines(line_id, line)`` holds lines such as ``{"name":"...","age":31}``.
Each non-blank line becomes one ``(line_id, name, age)`` row under a declared
schema: ``name`` only when the JSON value is a string, ``age`` only when it is
a JSON integer that fits 64 bits. A line that is not a complete JSON object
keeps its row with null fields and is flagged as malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import strip_ascii_space
from tessera.operators.relational import with_label
from tessera.session import fresh_folder
from tessera.sources.tables import read_for_parsing

LINES = "people_lines"
PEOPLE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("age", T.LongType(), True),
])


def parse_people(lines: DataFrame) -> DataFrame:
    """``line_id, name, age, malformed`` for every non-blank line."""
    # The parser stops after the first value, so the line is read inside brackets, where text behind it is an error.
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.col("line"), F.lit(after)))
    several = inside("[", "]")
    alone = inside('{"line":', "}").isNotNull() & F.variant_get(several, "$[1]", "variant").isNull()
    v = F.when(alone, F.variant_get(several, "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    name_v = F.variant_get(v, "$.name", "variant")
    age_v = F.variant_get(v, "$.age", "variant")
    name = F.when(is_object & (F.schema_of_variant(name_v) == "STRING"), F.variant_get(v, "$.name", "string"))
    age = F.when(is_object & (F.schema_of_variant(age_v) == "BIGINT"), F.variant_get(v, "$.age", "bigint"))
    kept = lines.where(strip_ascii_space("line") != "")
    return kept.select(
        F.col("line_id").cast("bigint").alias("line_id"),
        name.alias("name"),
        age.alias("age"),
        (~is_object).alias("malformed"),
    )


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_people(read_for_parsing(spark, data_dir, LINES))


def people_scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and age of every non-blank JSON line, a missing or ill-typed field being null."""
    return _people(spark, data_dir).select("line_id", "name", "age").to(PEOPLE_SCHEMA)


def people_to_parquet(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the parsed people to Parquet with overwrite (a rerun replaces, never adds) and reads them back."""
    out = out_path or fresh_folder(spark, "people")
    people_scan_json(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def people_age_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and age plus one; a null age stays null."""
    return _people(spark, data_dir).select("line_id", "name", (F.col("age") + 1).alias("age_plus_one"))


def people_adults(spark: SparkSession, data_dir: str, older_than: int = 21) -> DataFrame:
    """People strictly older than ``older_than``; null ages drop."""
    return _people(spark, data_dir).where(F.col("age") > older_than).select("line_id", "name", "age")


def people_teenager_labels(spark: SparkSession, data_dir: str, low: int = 13, high: int = 19) -> DataFrame:
    """'Name: <name>' for people aged ``low`` to ``high`` inclusive; a null name prints 'null'."""
    teens = _people(spark, data_dir).where(F.col("age").between(low, high))
    return with_label(teens, "label", "Name: %s", "name").select("line_id", "label")


def people_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per age, unknown age as its own group."""
    return _people(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def people_row_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's fields packed into a text map with exactly the keys 'name' and 'age'."""
    return _people(spark, data_dir).select(
        "line_id",
        F.create_map(F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string")).alias("fields"),
    )


def people_global_view(spark: SparkSession, data_dir: str, older_than: int = 21, view: str = "people") -> DataFrame:
    """People older than ``older_than``, queried from a second session through a global temporary view."""
    people_scan_json(spark, data_dir).createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    return other.sql(f"SELECT line_id, name, age FROM global_temp.{view} WHERE age > {int(older_than)}")
