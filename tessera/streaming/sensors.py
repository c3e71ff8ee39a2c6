"""Sensor file streams: store every reading, raise low-pressure alerts and merge them into incidents.

All streams parse lines with the same rules as the batch jobs and write each
micro-batch once, good and bad lines together, through ``foreachBatch`` into
its own ``batch=<id>`` folder. That folder is replaced if the batch is replayed
after a failure, so a restart from the checkpoint neither loses nor doubles a
batch. A stored reading is one row with a column for each family, which carries
the line's arrival time and id; reading the store keeps, per key and family,
the last line in stream order, so the result does not depend on how lines were
split into batches. Late lines are written under their own key like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import run_starts
from tessera.plans.sensor_lines import LOW_PSI, MEASURES, alert_rows, parse_sensor_lines
from tessera.session import fresh_folder
from tessera.sinks.batches import BatchStore
from tessera.sources.tables import keep_rows, stream_table, stream_text_lines


def _written(kept: Column, measures: list[str]) -> Column:
    """What a reading writes to one family, after its place in stream order; null unless ``kept``."""
    return F.when(kept, F.struct(F.col("arrived_at").cast("timestamp").alias("arrived_at"), "line_id", *measures))


def _families(good: Column) -> list[Column]:
    """The families of a parsed line: six measures in ``data``, and psi in ``alert`` when it is below 5.0."""
    return [_written(good, MEASURES).alias("data"), _written(good & (F.col("psi") < LOW_PSI), ["psi"]).alias("alert")]


def readings(parsed: DataFrame) -> DataFrame:
    """A row for every good line: its key and what it writes to each family."""
    return keep_rows(parsed, F.col("reject_reason").isNull()).select("row_key", *_families(F.lit(True)))


def latest_readings(readings: DataFrame) -> DataFrame:
    """The last write to each family of every key in stream order (arrival time, then line id).

    A line writes all cells of a family at once, so that whole families are
    compared and moved, not single cells.
    """
    return readings.groupBy("row_key").agg(F.max("data").alias("data"), F.max("alert").alias("alert"))


def _cells(family: str, measures: list[str]) -> list[Column]:
    names = [(F.lit(family), F.lit(m), F.col(f"{family}.{m}")) for m in measures]
    return [F.struct(f.alias("family"), q.alias("qualifier"), v.alias("value"), f"{family}.arrived_at", f"{family}.line_id") for f, q, v in names]


def family_cells(readings: DataFrame, *kept: str) -> DataFrame:
    """One row for every cell of ``readings``, with the columns ``kept`` of its reading.

    A row whose ``data`` is null gives the cells of that family without values.
    """
    data, alert = _cells("data", MEASURES), _cells("alert", ["psi"])
    return readings.select("row_key", *kept, F.inline(F.when(F.col("alert").isNull(), F.array(*data)).otherwise(F.array(*data, *alert))))


def reading_cells(parsed: DataFrame) -> DataFrame:
    """Every cell that the good lines write, with the line's place in stream order."""
    return family_cells(readings(parsed))


def _start(lines: DataFrame, write, checkpoint: str, processing_time: str | None):
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


class SensorIngest:
    """Folders of one ingest deployment: stored cells and quarantined lines in one batch store, and the checkpoint."""

    COLUMNS = (
        f"row_key string, data struct<arrived_at: timestamp, line_id: long, {', '.join(f'{m}: double' for m in MEASURES)}>, "
        "alert struct<arrived_at: timestamp, line_id: long, psi: double>, line_id long, line string, reason string"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = f"{self.root}/cells"
        self.batches = BatchStore(spark, self.store, self.COLUMNS)
        self.checkpoint = f"{self.root}/checkpoint"

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        nothing = F.lit(None)
        return latest_readings(rows).withColumns({"line_id": nothing.cast("long"), "line": nothing.cast("string"), "reason": nothing.cast("string")})

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Writes each good line as one row with its families, and each bad line as one row with its reason, in one pass."""
        good, bad = F.col("reject_reason").isNull(), F.col("reject_reason").isNotNull()
        rows = parse_sensor_lines(batch).select(
            F.when(good, F.col("row_key")).alias("row_key"), *_families(good),
            *[F.when(bad, F.col(c)).alias(c) for c in ("line_id", "line")], F.col("reject_reason").alias("reason"),
            F.when(good, F.lit("cell")).otherwise(F.lit("quarantine")).alias("kind"),
        )
        self.batches.write(rows, batch_id)
        self.batches.compact_regularly(self._latest, batch_id, "cell")

    def start(self, lines: DataFrame, processing_time: str | None = None):
        """Starts the stream; ``processing_time`` such as '2 seconds' when deployed, else all available input."""
        return _start(lines, self.write_batch, self.checkpoint, processing_time)

    def current_cells(self) -> DataFrame:
        """Stored cells resolved to the last line in stream order."""
        return family_cells(latest_readings(self.batches.rows("cell"))).select("row_key", "family", "qualifier", "value")

    def quarantined(self) -> DataFrame:
        return self.batches.rows("quarantine").select("line_id", "line", "reason")


def sensor_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Runs the ingest stream over the sensor lines and returns the stored cells."""
    ingest = SensorIngest(spark, root or fresh_folder(spark, "sensor-ingest"))
    ingest.start(stream_table(spark, data_dir, "sensor_lines")).awaitTermination()
    return ingest.current_cells()


def start_alert_stream(lines: DataFrame, out_path: str, checkpoint: str, processing_time: str | None = None):
    """Writes the alerts of every micro-batch to ``batch=<id>`` under ``out_path``.

    Each batch replaces its own folder when replayed, so a restart from the
    checkpoint neither loses nor doubles alerts.
    """
    base = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        alert_rows(parse_sensor_lines(batch)).write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    return _start(lines, write, checkpoint, processing_time)


def read_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Alerts written by ``start_alert_stream``."""
    return spark.read.parquet(out_path).select("line_id", "row_key", "psi")


def sensor_stream_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Runs the alert stream over the sensor lines and returns the alerts it wrote."""
    base = (root or fresh_folder(spark, "sensor-alerts")).rstrip("/")
    start_alert_stream(stream_table(spark, data_dir, "sensor_lines"), f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{base}/alerts")


class PressureWatch:
    """Low-pressure incidents of a watched folder of sensor text files.

    The store keeps, for every sensor and minute, whether pressure was low and
    how low. Incidents are runs of low minutes and are worked out from there,
    so a file that arrives late can split an incident or join two.
    """

    COLUMNS = "resid string, minute timestamp_ntz, low boolean, psi double, line string, reason string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches = BatchStore(spark, f"{self.root}/minutes", self.COLUMNS)
        self.checkpoint = f"{self.root}/checkpoint"

    @staticmethod
    def _minutes(rows: DataFrame) -> DataFrame:
        """One row per sensor and minute, low if any of its readings is."""
        nothing = F.lit(None).cast("string")
        minutes = rows.groupBy("resid", "minute").agg(F.max("low").alias("low"), F.min("psi").alias("psi"))
        return minutes.withColumns({"line": nothing, "reason": nothing})

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Writes the minutes of good lines with a time and the bad lines with their reason."""
        bad, low = F.col("reject_reason").isNotNull(), F.col("psi") < LOW_PSI
        rows = keep_rows(parse_sensor_lines(batch), bad | F.col("reading_time").isNotNull()).select(
            "resid", F.col("reading_time").alias("minute"), low.alias("low"), F.when(low, F.col("psi")).alias("psi"),
            F.when(bad, F.col("line")).alias("line"), F.col("reject_reason").alias("reason"),
            F.when(bad, F.lit("quarantine")).otherwise(F.lit("minute")).alias("kind"),
        )
        self.batches.write(rows, batch_id)
        self.batches.compact_regularly(self._minutes, batch_id, "minute")

    def start(self, folder: str, processing_time: str | None = None, **options):
        """Watches ``folder``; ``options`` go to ``stream_text_lines``."""
        return _start(stream_text_lines(self.spark, folder, **options), self.write_batch, self.checkpoint, processing_time)

    def quarantined(self) -> DataFrame:
        return self.batches.rows("quarantine").select("line", "reason")

    def incidents(self) -> DataFrame:
        """(resid, started, ended, low_minutes, lowest_psi) of every longest run of low minutes.

        Only a minute with readings that are all normal ends an incident.
        """
        minutes = self._minutes(self.batches.rows("minute")).select("resid", "minute", "low", "psi")
        runs = run_starts(minutes, ["resid"], ["minute"], lambda previous: F.col("low") != previous["low"])
        return runs.where("low").groupBy("resid", F.col("run.minute").alias("started")).agg(
            F.max("minute").alias("ended"), F.count("*").alias("low_minutes"), F.min("psi").alias("lowest_psi")
        )
