"""Jobs over ``string_commands``, the command log of a store that holds strings only.

Each job computes the store's state for all keys at once; the operators say
how the commands behave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import renames, strings
from tessera.sources.tables import read_table

LOG = "string_commands"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def live_values_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-03-20 00:00:00") -> DataFrame:
    """Values alive at ``as_of``, with the seconds left; expiry follows a renamed key."""
    return renames.live_values(_log(spark, data_dir), as_of)


def string_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bytes of every value after appends and writes at a byte offset."""
    return strings.overwritten_values(_log(spark, data_dir))


def float_counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number in every counter after fractional increments, with the increments that met text."""
    return strings.float_counters(_log(spark, data_dir))


FLOAT_COUNTER_VALUES_SQL = """
WITH c AS (
  SELECT DISTINCT seq, key, upper(cmd) AS op, value, amount FROM string_commands
  WHERE upper(cmd) = 'DEL' OR (upper(cmd) = 'SET' AND value IS NOT NULL)
     OR (upper(cmd) = 'INCRBYFLOAT' AND amount IS NOT NULL AND isfinite(amount))),
s AS (
  SELECT *, COUNT(*) FILTER (WHERE op <> 'INCRBYFLOAT') OVER (PARTITION BY key ORDER BY seq) AS span,
         CASE op WHEN 'DEL' THEN '0' WHEN 'SET' THEN value END AS start
  FROM c),
p AS (
  SELECT key, span, COALESCE(MAX(start), '0') AS start, bool_or(op = 'SET') AS was_set,
         COUNT(*) FILTER (WHERE op = 'INCRBYFLOAT') AS n, COALESCE(SUM(CASE WHEN op = 'INCRBYFLOAT' THEN amount END), 0) AS added
  FROM s GROUP BY key, span),
v AS (
  SELECT *, regexp_full_match(start, '-?[0-9]+([.][0-9]+)?') AS numeric FROM p)
SELECT key, arg_max(struct_pack(v := CASE WHEN numeric AND (was_set OR n > 0) THEN TRY_CAST(start AS DOUBLE) + added END), span).v AS value,
       CAST(SUM(CASE WHEN numeric THEN 0 ELSE n END) AS BIGINT) AS rejected
FROM v GROUP BY key HAVING SUM(n) > 0
"""


def update_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values when updates only reach keys that exist, with the updates that did and did not."""
    return strings.updated_values(_log(spark, data_dir))


UPDATE_IF_PRESENT_SQL = """
WITH c AS (
  SELECT DISTINCT seq, key, upper(cmd) AS op, value FROM string_commands
  WHERE upper(cmd) = 'DEL' OR (upper(cmd) IN ('SET', 'SETNX', 'SETXX') AND value IS NOT NULL)),
b AS (
  SELECT *, COALESCE(last_value(CASE WHEN op <> 'SETXX' THEN op END IGNORE NULLS) OVER (
    PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'DEL') <> 'DEL' AS present FROM c),
w AS (
  SELECT *, op IN ('SET', 'DEL') OR (op = 'SETNX' AND NOT present) OR (op = 'SETXX' AND present) AS effective FROM b)
SELECT key, arg_max(struct_pack(v := value), CASE WHEN effective THEN seq END).v AS value,
       COUNT(*) FILTER (WHERE op = 'SETXX' AND present) AS updated, COUNT(*) FILTER (WHERE op = 'SETXX' AND NOT present) AS missed
FROM w GROUP BY key
"""
