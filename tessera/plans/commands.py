"""Jobs over the key-value store command log ``kv_commands``.

Each job computes the store's final state for every key of the log at once;
see ``tessera.operators.keyed`` for the semantics of each data type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import keyed, renames
from tessera.sources.tables import read_table

LOG = "kv_commands"
TAG_KEYS = ["tags:0", "tags:1", "tags:2"]
RANK_KEYS = ["rank:global", "rank:0"]
RANK_WEIGHTS = [1.0, 2.0]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every key after its SETs and DELs."""
    return keyed.latest_values(_log(spark, data_dir))


LATEST_VALUE_SQL = """
SELECT key, value FROM (
  SELECT key, arg_max(upper(cmd), seq) AS op, arg_max(value, seq) AS value
  FROM kv_commands
  WHERE upper(cmd) = 'DEL' OR (upper(cmd) = 'SET' AND value IS NOT NULL)
  GROUP BY key) t
WHERE op = 'SET'
"""


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every SET with a value, the value it replaced."""
    return keyed.previous_values(_log(spark, data_dir))


PREVIOUS_VALUE_SQL = """
WITH w AS (
  SELECT DISTINCT seq, key, upper(cmd) AS op, value FROM kv_commands
  WHERE upper(cmd) = 'DEL' OR (upper(cmd) = 'SET' AND value IS NOT NULL)),
p AS (
  SELECT *, lag(op) OVER (PARTITION BY key ORDER BY seq) AS pop,
            lag(value) OVER (PARTITION BY key ORDER BY seq) AS pval FROM w)
SELECT seq, key, value, CASE WHEN pop = 'SET' THEN pval END AS previous FROM p WHERE op = 'SET'
"""


def conditional_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values when SETNX only writes absent keys, with ignored SETNX counts."""
    return keyed.conditional_values(_log(spark, data_dir))


CONDITIONAL_UPSERT_SQL = """
WITH c AS (
  SELECT DISTINCT seq, key, upper(cmd) AS op, value FROM kv_commands
  WHERE upper(cmd) = 'DEL' OR (upper(cmd) IN ('SET', 'SETNX') AND value IS NOT NULL)),
p AS (SELECT *, lag(op) OVER (PARTITION BY key ORDER BY seq) AS pop FROM c),
e AS (SELECT *, op = 'SET' OR (op = 'SETNX' AND (pop IS NULL OR pop = 'DEL')) AS eff FROM p)
SELECT key, arg_max(value, CASE WHEN eff THEN seq END) AS value,
       CAST(COUNT(*) FILTER (WHERE op = 'SETNX' AND NOT eff) AS BIGINT) AS ignored_setnx
FROM e GROUP BY key HAVING arg_max(op, seq) <> 'DEL'
"""


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of INCRBY per key and HINCRBY per hash field."""
    return keyed.counter_totals(_log(spark, data_dir))


COUNTER_TOTALS_SQL = """
SELECT key, field, CAST(SUM(CAST(amount AS BIGINT)) AS BIGINT) AS total FROM (
  SELECT DISTINCT seq, key, CASE WHEN upper(cmd) = 'HINCRBY' THEN field END AS field, amount
  FROM kv_commands
  WHERE amount IS NOT NULL AND (upper(cmd) = 'INCRBY' OR (upper(cmd) = 'HINCRBY' AND field IS NOT NULL))) t
GROUP BY key, field
"""


def ordered_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """APPEND fragments joined per key in write order."""
    return keyed.appended_text(_log(spark, data_dir))


ORDERED_APPEND_SQL = """
SELECT key, COALESCE(string_agg(value, '' ORDER BY seq), '') AS text FROM (
  SELECT DISTINCT seq, key, value FROM kv_commands WHERE upper(cmd) = 'APPEND') t
GROUP BY key
"""


def retention_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-03-20 00:00:00") -> DataFrame:
    """Keys alive at ``as_of`` under their expiry settings, with seconds left."""
    return keyed.retention_as_of(_log(spark, data_dir), as_of)


def key_search(spark: SparkSession, data_dir: str, pattern: str = "user:1*") -> DataFrame:
    """Keys matching a glob pattern, counted by kind."""
    return keyed.key_search(_log(spark, data_dir), pattern)


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current string values after SETs, DELs and RENAMEs."""
    return renames.renamed_values(_log(spark, data_dir))


def user_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value and a found flag for every key named in the log."""
    return keyed.value_lookup(_log(spark, data_dir))


USER_VALUE_LOOKUP_SQL = f"""
SELECT k.key, v.value, v.value IS NOT NULL AS found
FROM (SELECT DISTINCT key FROM kv_commands) k LEFT JOIN ({LATEST_VALUE_SQL}) v ON k.key = v.key
"""


def string_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte length and head and tail byte slices of every current string value."""
    return keyed.byte_ranges(keyed.latest_values(_log(spark, data_dir)))


def set_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members of every set with the set's size."""
    return keyed.with_group_size(keyed.set_members(_log(spark, data_dir)), "key", "set_size")


SET_MEMBERS_SQL = """
SELECT key, member FROM (
  SELECT key, field AS member, arg_max(upper(cmd), seq) AS op FROM kv_commands
  WHERE upper(cmd) IN ('SADD', 'SREM') AND field IS NOT NULL GROUP BY key, field) t
WHERE op = 'SADD'
"""

SET_MEMBERSHIP_SQL = f"""
SELECT key, member, COUNT(*) OVER (PARTITION BY key) AS set_size FROM ({SET_MEMBERS_SQL}) s
"""


def set_intersect(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Members present in every named set."""
    return keyed.set_intersection(keyed.set_members(_log(spark, data_dir)), keys or TAG_KEYS)


SET_INTERSECT_SQL = f"""
SELECT member FROM ({SET_MEMBERS_SQL}) s WHERE key IN ('tags:0', 'tags:1', 'tags:2')
GROUP BY member HAVING COUNT(*) = 3
"""


def set_union(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Members present in any named set."""
    return keyed.set_union(keyed.set_members(_log(spark, data_dir)), keys or TAG_KEYS)


SET_UNION_SQL = f"""
SELECT DISTINCT member FROM ({SET_MEMBERS_SQL}) s WHERE key IN ('tags:0', 'tags:1', 'tags:2')
"""


def set_difference(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Members of the first named set that are in none of the others."""
    return keyed.set_difference(keyed.set_members(_log(spark, data_dir)), keys or TAG_KEYS)


SET_DIFFERENCE_SQL = f"""
SELECT member FROM ({SET_MEMBERS_SQL}) s WHERE key = 'tags:0'
EXCEPT
SELECT member FROM ({SET_MEMBERS_SQL}) s WHERE key IN ('tags:1', 'tags:2')
"""


def set_sample_member(spark: SparkSession, data_dir: str, seed: str = "42") -> DataFrame:
    """A repeatable pseudo-random member of every set."""
    return keyed.sample_member(keyed.set_members(_log(spark, data_dir)), seed)


SET_SAMPLE_MEMBER_SQL = f"""
SELECT key, arg_min(member, md5('42' || member) || chr(1) || member) AS member
FROM ({SET_MEMBERS_SQL}) s GROUP BY key
"""


def attribute_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current field-to-value map of every hash."""
    return keyed.hash_maps(keyed.hash_fields(_log(spark, data_dir)))


def attribute_lookup(spark: SparkSession, data_dir: str, wanted: str = "email") -> DataFrame:
    """Field count, sorted field names and one looked-up field of every hash."""
    return keyed.hash_lookup(keyed.hash_fields(_log(spark, data_dir)), wanted)


def ordered_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list built from head and tail pushes, one row per element."""
    return keyed.ordered_lists(keyed.list_pushes(_log(spark, data_dir))).select("key", "pos", "value")


ORDERED_LIST_SQL = """
WITH p AS (
  SELECT DISTINCT seq, key, upper(cmd) AS op, value FROM kv_commands
  WHERE upper(cmd) IN ('LPUSH', 'RPUSH') AND value IS NOT NULL)
SELECT key,
       CAST(ROW_NUMBER() OVER (PARTITION BY key ORDER BY CASE WHEN op = 'LPUSH' THEN 0 ELSE 1 END,
                                CASE WHEN op = 'LPUSH' THEN -seq ELSE seq END) - 1 AS INTEGER) AS pos,
       value
FROM p
"""


def list_slice(spark: SparkSession, data_dir: str, start: int = 1, stop: int = -2) -> DataFrame:
    """A position range of every list, negative positions counting from the end."""
    lists = keyed.ordered_lists(keyed.list_pushes(_log(spark, data_dir)))
    return keyed.list_slice(lists, start, stop)


LIST_SLICE_SQL = f"""
SELECT key, pos, value FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY key) AS n FROM ({ORDERED_LIST_SQL}) l) t
WHERE pos >= GREATEST(1, 0) AND pos <= LEAST(n - 2, n - 1)
"""


def list_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list's final contents after pushes, positional replacements and removals."""
    return keyed.edited_lists(_log(spark, data_dir))


def list_sorted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list's values sorted as text, with their rank."""
    return keyed.sorted_list_values(keyed.ordered_lists(keyed.list_pushes(_log(spark, data_dir))))


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score of every ranking member, with the ranking's size."""
    return keyed.with_group_size(keyed.score_table(_log(spark, data_dir)), "key", "zset_size")


def score_band(spark: SparkSession, data_dir: str, lo: float = 100.0, hi: float = 500.0) -> DataFrame:
    """Members per ranking whose score lies in ``[lo, hi]``."""
    return keyed.score_band_counts(keyed.score_table(_log(spark, data_dir)), lo, hi)


def combine_scores(spark: SparkSession, data_dir: str, keys: list[str] | None = None, weights: list[float] | None = None) -> DataFrame:
    """Weighted union of rankings by sum, with a flag for members in all of them."""
    return keyed.combined_scores(keyed.score_table(_log(spark, data_dir)), keys or RANK_KEYS, weights or RANK_WEIGHTS)


def zset_member_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending and descending 0-based rank of every member in its ranking."""
    return keyed.score_ranks(keyed.score_table(_log(spark, data_dir)))


def zset_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` members of every ranking by score."""
    return keyed.top_scores(keyed.score_table(_log(spark, data_dir)), k)


def zset_rank_range(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 3) -> DataFrame:
    """Members of every ranking between two ranks (both included, negative from the end)."""
    return keyed.rank_range(keyed.score_ranks(keyed.score_table(_log(spark, data_dir))), start, stop)


def list_numeric_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list's values sorted as numbers; lists holding text are rejected."""
    return keyed.numeric_sorted_lists(keyed.ordered_lists(keyed.list_pushes(_log(spark, data_dir))))
