"""Jobs that run caller-supplied Python row functions over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from tessera.operators.user_functions import flat_map_rows, map_rows
from tessera.plans.messages import decoded
from tessera.plans.people import parse_people
from tessera.sources.tables import read_table


def person_summary(row: Row) -> tuple:
    """Reads the id by position and the other fields by name."""
    name = row["name"] if row["name"] is not None else "unknown"
    age = row.age
    return (row[0], f"{name} ({age if age is not None else '?'})")


def people_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text summary of every parsed person, made by a Python function per row."""
    people = parse_people(read_table(spark, data_dir, "people_lines")).select("line_id", "name", "age")
    return map_rows(people, person_summary, "line_id bigint, summary string")


def java_words(text: str) -> list[str]:
    """``text.split(" ")`` with the JVM's rule: trailing empty tokens dropped, '' gives ['']."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def message_words(row: Row):
    if row.value is None:
        return
    for i, w in enumerate(java_words(row.value)):
        yield (row.topic, row.kafka_partition, row.kafka_offset, i, w)


def message_words_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every message value, one row each, made by a Python function returning many rows."""
    msgs = decoded(read_table(spark, data_dir, "topic_messages")).select("topic", "kafka_partition", "kafka_offset", "value")
    return flat_map_rows(
        msgs, message_words, "topic string, kafka_partition int, kafka_offset bigint, pos int, word string"
    )
