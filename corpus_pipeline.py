"""Preparing a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps; its result is written as Parquet and read again for the next stage. All
but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, near_duplicates, pieces, quality, secrets
from tessera.llm.stored import stored
from tessera.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return near_duplicates.keep_one_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced and ``n_chars`` brought up to date."""
    redacted = docs.withColumn("text", secrets.redact(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("piece ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
