"""Reading the Parquet tables and text files a job works on, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Files that a stream takes into one micro-batch unless told otherwise, so that a backlog runs as many batches.
FILES_PER_BATCH = 200


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of the Parquet files of one table.

    The file source needs a folder or a glob, so the table's file name is
    given as a one-character class glob; every file that later lands under
    that name is picked up as new input.
    """
    path = table_path(data_dir, name)
    head, tail = path.rsplit("/", 1)
    pattern = f"{head}/[{tail[0]}]{tail[1:]}"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _with_origin(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.xxhash64("_metadata.file_path", "value").alias("line_id"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with the columns of the raw line tables, ready for their parsers.

    ``arrived_at`` is when the file was last written. Equal lines of one file
    have the same ``line_id``.
    """
    return _with_origin(spark.read.text(path))


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """As ``read_text_lines``, as a stream of every text file that lands in ``folder``."""
    return _with_origin(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder))


def keep_rows(parsed: DataFrame, condition) -> DataFrame:
    """``parsed.where(condition)``, kept above the parse.

    Pushed down, a filter on the results of a parse would run the parse a
    second time inside the filter. The optimizer moves no filter below a
    projection that is not deterministic, such as one that adds the task's
    number, so each line is parsed once. The filter reads that number, since
    an unused column would be dropped first.
    """
    return parsed.withColumn("_task", F.spark_partition_id()).where(condition & (F.col("_task") >= 0)).drop("_task")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Batch read of a table of raw text for parsing, over ``partitions`` tasks where given.

    Parsing is CPU-bound: a caller who knows that the files have fewer splits
    than the cluster has cores can ask for more partitions.
    """
    lines = read_table(spark, data_dir, name)
    return lines.repartition(partitions) if partitions else lines
