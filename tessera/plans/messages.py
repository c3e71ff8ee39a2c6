"""Jobs over topic messages.

``topic_messages(topic, kafka_partition, kafka_offset, msg_ts, msg_key,
msg_value)`` holds messages read from topics, keys and values as bytes.
Values are UTF-8 text split into words on single spaces, with the JVM's
``String.split`` rule for empty and trailing tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.digest import row_digest
from tessera.functions.text import java_split_tokens
from tessera.session import fresh_folder
from tessera.sources.tables import read_for_parsing, read_table

MESSAGES = "topic_messages"
IDENTITY = ["topic", "kafka_partition", "kafka_offset"]


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with key and value bytes decoded as UTF-8 text, invalid bytes as the replacement character."""
    text = lambda column: F.make_valid_utf8(F.col(column).cast("string"))
    return messages.withColumn("key", text("msg_key")).withColumn("value", text("msg_value"))


def message_tokens(messages: DataFrame) -> DataFrame:
    """One row per token: message identity, 0-based position and word."""
    return decoded(messages).select(*IDENTITY, F.posexplode(java_split_tokens(F.col("value"))).alias("pos", "word"))


def word_counts(tokens: DataFrame, keep_empty: bool = True) -> DataFrame:
    words = tokens if keep_empty else tokens.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def message_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word, the empty token included."""
    return word_counts(message_tokens(read_for_parsing(spark, data_dir, MESSAGES)))


def run_tokenize(messages: DataFrame, out_path: str) -> dict:
    """Writes the tokens of every message and observes message counts in the same pass.

    The pass has no shuffle, so its metrics come only from the tasks that
    committed output and each message is counted once even when a task is
    retried. Returns messages, null values, blank values and tokens.
    """
    values = decoded(messages)
    tokens = java_split_tokens(F.col("value"))
    obs = Observation("tokenize")
    observed = values.withColumn("_tokens", tokens).observe(
        obs,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.rtrim(F.col("value")) == "").alias("blank_values"),
        F.coalesce(F.sum(F.coalesce(F.array_size("_tokens"), F.lit(0))), F.lit(0)).cast("bigint").alias("tokens"),
    )
    observed.select(*IDENTITY, F.posexplode("_tokens").alias("pos", "word")).write.mode("errorifexists").parquet(out_path)
    return obs.get


def message_blank_count(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Message, null-value, blank-value and token counts observed while tokenizing."""
    counts = run_tokenize(read_for_parsing(spark, data_dir, MESSAGES), out_path or fresh_folder(spark, "tokens"))
    return spark.createDataFrame(
        [(counts["messages"], counts["null_values"], counts["blank_values"], counts["tokens"])],
        "messages bigint, null_values bigint, blank_values bigint, tokens bigint",
    )


def message_key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and decoded key (null its own group) with first and last message time."""
    msgs = decoded(read_table(spark, data_dir, MESSAGES))
    return msgs.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")
    )


MESSAGE_KEY_ACTIVITY_SQL = """
SELECT topic, decode(msg_key) AS key, COUNT(*) AS messages, MIN(msg_ts) AS first_ts, MAX(msg_ts) AS last_ts
FROM topic_messages GROUP BY 1, 2
"""


def message_retry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: messages, distinct (key, value) contents, and the extra copies of repeated contents.

    A producer retry re-sends the same key and value under a new offset;
    ``repeated_copies`` counts every message beyond the first of its content.
    Contents are grouped by digest, so message bodies are not shuffled.
    """
    msgs = read_table(spark, data_dir, MESSAGES)
    content = row_digest("msg_key", "msg_value")
    per_content = msgs.groupBy("topic", content.alias("_content")).agg(F.count(F.lit(1)).alias("c"))
    return per_content.groupBy("topic").agg(
        F.sum("c").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_contents"),
        F.sum(F.col("c") - 1).cast("bigint").alias("repeated_copies"),
    )


MESSAGE_RETRY_COUNTS_SQL = """
SELECT topic, CAST(SUM(c) AS BIGINT) AS messages, COUNT(*) AS distinct_contents,
       CAST(SUM(c - 1) AS BIGINT) AS repeated_copies
FROM (SELECT topic, msg_key, msg_value, COUNT(*) AS c FROM topic_messages GROUP BY ALL) t
GROUP BY topic
"""
