"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import fresh_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps read the files instead of computing ``df`` again, a lost
    executor takes none of it along, and Spark knows its size, so that joins
    broadcast it only where it is small.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Latest:
    """A table that is stored again and again, each version computed from the one before.

    The version before goes once the next is stored, and so do the files that
    Spark shuffled for it. Both would else stay on disk until the job ends.
    """

    def __init__(self, purpose: str):
        self._purpose, self._folder = purpose, None

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet to a new shared folder and read back; ``df`` itself is not to be used again."""
        spark = df.sparkSession
        folder, setting = fresh_folder(spark, self._purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(folder)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, setting)
        if self._folder:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._folder = folder
        return spark.read.schema(df.schema).parquet(folder)
