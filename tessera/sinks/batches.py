"""What a stream has written so far, readable in a time that does not grow with its age.

Every micro-batch has a folder of its own, which it replaces when it is run
again after a failure. A reader would have to go through ever more of them.
From time to time, older batches are therefore folded into a snapshot: a table
that gives the same answers with fewer rows. A snapshot counts once a manifest
names it, so that readers see the old state or the new one, never a half.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_folder

#: Batches between two snapshots.
SNAPSHOT_EVERY = 50


class BatchStore:
    """Rows of the columns in ``schema``, written in numbered batches under ``path``.

    Without a schema the columns are those of the files. Rows may also have a column ``kind``; each kind then has its own files and
    can be read by itself. Nothing is deleted: batches that a snapshot stands
    for are no longer read and can be removed by whoever owns the folder.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._manifest = f"{self.path}-manifest"

    def _read(self, path: str, partitions: str = "") -> DataFrame:
        reader = self.spark.read
        return (reader.schema(self.schema + partitions) if self.schema else reader).parquet(path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy("kind") if "kind" in rows.columns else writer).parquet(f"{self.path}/batch={batch_id}")

    def _snapshot(self, kind: str | None) -> tuple[int, str | None]:
        """The last batch that the newest snapshot stands for, and its folder; -1 and none without one."""
        try:
            manifest = self.spark.read.schema("kind string, through long, folder string").parquet(self._manifest)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, None
        newest = manifest.where(F.col("kind").eqNullSafe(F.lit(kind))).agg(F.max(F.struct("through", "folder")).alias("s")).first().s
        return (newest.through, newest.folder) if newest else (-1, None)

    def _later(self, kind: str | None, after: int) -> DataFrame:
        rows = self._read(self.path, ", kind string, batch long").where(F.col("batch") > after)
        return rows if kind is None else rows.where(F.col("kind") == kind)

    def rows(self, kind: str | None = None) -> DataFrame:
        """The newest snapshot and all rows written after it."""
        through, folder = self._snapshot(kind)
        later = self._later(kind, through).drop("kind", "batch")
        return later if folder is None else self._read(folder).unionByName(later)

    def compact(self, fold: Callable[[DataFrame], DataFrame], through: int, kind: str | None = None) -> None:
        """Folds all rows up to batch ``through`` into a snapshot.

        ``fold`` takes and returns rows of the store. Those batches must be
        complete: a stream that is writing batch n can fold all before it.
        """
        before, folder = self._snapshot(kind)
        if through <= before:
            return
        rows = self._later(kind, before).where(F.col("batch") <= through).drop("kind", "batch")
        if folder is not None:
            rows = self._read(folder).unionByName(rows)
        target = fresh_folder(self.spark, "snapshot")
        fold(rows).write.parquet(target)
        self.spark.createDataFrame([(kind, through, target)], "kind string, through long, folder string").coalesce(1).write.mode("append").parquet(self._manifest)

    def compact_regularly(self, fold: Callable[[DataFrame], DataFrame], batch_id: int, kind: str | None = None) -> None:
        """To be called when batch ``batch_id`` is written: folds those before it every ``SNAPSHOT_EVERY`` batches."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            self.compact(fold, batch_id - 1, kind)
