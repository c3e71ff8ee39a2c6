"""The key-value command log applied as a stream.

SET and DEL decide a key's string value. Spark's streaming aggregation keeps,
per key, the command with the greatest ``seq`` in its state store, so the
result follows ``seq`` order whatever the batch split, and replayed copies of
a command change nothing. Each batch's updated keys go to a batch store; the
current value of a key is its newest state there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keyed import string_writes
from tessera.session import fresh_folder
from tessera.sinks.batches import BatchStore
from tessera.sources.tables import stream_table


class StreamingStringStore:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.updates = BatchStore(spark, f"{self.root}/updates", "key string, seq long, op string, value string")
        self.checkpoint = f"{self.root}/checkpoint"

    @staticmethod
    def _latest(updates: DataFrame) -> DataFrame:
        latest = updates.groupBy("key").agg(F.max_by(F.struct("seq", "op", "value"), "seq").alias("w"))
        return latest.select("key", "w.*")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self.updates.write(batch, batch_id)
        self.updates.compact_regularly(self._latest, batch_id)

    def start(self, log: DataFrame, processing_time: str | None = None):
        state = string_writes(log).groupBy("key").agg(F.max_by(F.struct("seq", "op", "value"), "seq").alias("w"))
        rows = state.select("key", F.col("w.seq").alias("seq"), F.col("w.op").alias("op"), F.col("w.value").alias("value"))
        writer = rows.writeStream.outputMode("update").foreachBatch(self._write).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        return writer.start()

    def current(self) -> DataFrame:
        return self._latest(self.updates.rows()).where(F.col("op") == "SET").select("key", "value")


def kv_command_stream_apply(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the command log and returns the current string value of every key."""
    store = StreamingStringStore(spark, root or fresh_folder(spark, "kv-stream"))
    store.start(stream_table(spark, data_dir, "kv_commands")).awaitTermination()
    return store.current()
