"""Message streams: tokenizing, running word counts and a per-batch preview.

In production the source is Kafka (``kafka_source``); the same
transformations run on any stream with the topic message columns, such as
Parquet files landing in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.messages import IDENTITY, decoded, message_tokens
from tessera.session import fresh_folder
from tessera.sinks.batches import BatchStore
from tessera.sources.tables import FILES_PER_BATCH, stream_table


def kafka_source(spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest") -> DataFrame:
    """Topic messages from Kafka with the column names the jobs use (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def _trigger(writer, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def start_tokenize(messages: DataFrame, out_path: str, checkpoint: str, processing_time: str | None = None):
    """Appends one row per token to Parquet; the file sink log commits each batch once."""
    tokens = message_tokens(messages)
    writer = tokens.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), processing_time).start()


def message_stream_tokenize(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    base = (root or fresh_folder(spark, "message-tokens")).rstrip("/")
    start_tokenize(stream_table(spark, data_dir, "topic_messages"), f"{base}/tokens", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/tokens")


class RunningWordCount:
    """Stateful word counts kept by Spark's state store across micro-batches.

    Each batch's updated counts go to a batch store; the current count of a
    word is that of the latest batch that updated it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.updates = BatchStore(spark, f"{self.root}/updates", "word string, n long, batch_id long")
        self.checkpoint = f"{self.root}/checkpoint"

    @staticmethod
    def _latest(updates: DataFrame) -> DataFrame:
        return updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"), F.max("batch_id").alias("batch_id"))

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self.updates.write(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        self.updates.compact_regularly(self._latest, batch_id)

    def start(self, messages: DataFrame, processing_time: str | None = None):
        counts = message_tokens(messages).where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        writer = counts.writeStream.outputMode("update").foreachBatch(self._write).option("checkpointLocation", self.checkpoint)
        return _trigger(writer, processing_time).start()

    def current(self) -> DataFrame:
        return self._latest(self.updates.rows()).select("word", "n")


def message_stream_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    counter = RunningWordCount(spark, root or fresh_folder(spark, "word-count"))
    counter.start(stream_table(spark, data_dir, "topic_messages")).awaitTermination()
    return counter.current()


def start_console_preview(stream: DataFrame, rows: int = 10, processing_time: str | None = None):
    """Prints the first ``rows`` rows of every micro-batch on the console."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    return _trigger(writer, processing_time).start()


def start_preview(stream: DataFrame, out_path: str, checkpoint: str, order: list[str], rows: int = 10, processing_time: str | None = None):
    """Keeps the first ``rows`` rows of every micro-batch, in ``order``, in a folder per batch.

    The top rows are an ordered take per batch, so no batch is sorted whole.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy(*order).limit(rows).withColumn("batch_id", F.lit(batch_id))
        head.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return _trigger(writer, processing_time).start()


def stream_preview(spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """First ten messages (by topic, partition, offset) of every micro-batch of the message stream."""
    base = (root or fresh_folder(spark, "preview")).rstrip("/")
    stream = decoded(stream_table(spark, data_dir, "topic_messages", max_files_per_trigger)).select(*IDENTITY, "key", "value")
    start_preview(stream, f"{base}/preview", f"{base}/checkpoint", IDENTITY).awaitTermination()
    return spark.read.parquet(f"{base}/preview")
