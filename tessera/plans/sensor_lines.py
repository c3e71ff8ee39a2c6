"""Batch jobs over the raw sensor lines.

``sensor_lines(line_id, source_file, arrived_at, line)`` holds the text lines
of the hourly sensor files as a file stream delivers them. A good line is
``resid,date,time,hz,disp,flo,sedPPM,psi,chlPPM``: at least nine
comma-separated fields whose last six parse as decimals once ASCII white
space and control characters are trimmed. Anything else is quarantined with
a reason instead of failing the job. Replayed and late lines are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import field, parse_decimal, strip_control
from tessera.operators.ordering import global_row_numbers
from tessera.operators.quantiles import medians
from tessera.session import cut_lineage, fresh_folder
from tessera.sources.tables import keep_rows, read_for_parsing

LINES = "sensor_lines"
MEASURES = ["hz", "disp", "flo", "sedPPM", "psi", "chlPPM"]
LOW_PSI = 5.0
#: Three standard deviations of normally distributed readings, in median distances from the median.
FAR_IN_MEDIAN_DISTANCES = 4.4478
READING_COLUMNS = ["line_id", "resid", "date", "time", "reading_time", *MEASURES]

_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"


def reading_time(date: Column, time_text: Column) -> Column:
    """Timestamp without zone from ``M/d/yy`` (years 2000-2099) and ``H:mm``; null if either fails."""
    day = F.try_to_date(date, "M/d/yy")
    ok = day.isNotNull() & time_text.rlike(_TIME_PATTERN)
    hour = F.regexp_extract(time_text, _TIME_PATTERN, 1).cast("int")
    minute = F.regexp_extract(time_text, _TIME_PATTERN, 2).cast("int")
    return F.when(
        ok,
        F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0)),
    )


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reject_reason`` (null for a good line).

    Reasons: ``empty`` (nothing but white space), ``short`` (fewer than nine
    fields), ``header`` (the column-name line) and ``non_numeric`` (a measure
    that is not a decimal). The parse is staged in projections so each field
    is split, trimmed and checked once per line.
    """
    split = lines.withColumn("_p", F.split(F.col("line"), ",", -1))
    trimmed = split.select(
        "*",
        *[strip_control(field("_p", 3 + i)).alias(f"_t{i}") for i in range(len(MEASURES))],
        F.size("_p").alias("_n"),
    )
    parsed = trimmed.select(
        "*", *[parse_decimal(F.col(f"_t{i}")).alias(m) for i, m in enumerate(MEASURES)]
    )
    numeric = F.lit(True)
    for m in MEASURES:
        numeric = numeric & F.col(m).isNotNull()
    reason = (
        F.when(strip_control("line") == "", F.lit("empty"))
        .when(F.col("_n") < 9, F.lit("short"))
        .when(~numeric & (F.lower(strip_control(field("_p", 0))) == "resid"), F.lit("header"))
        .when(~numeric, F.lit("non_numeric"))
    )
    resid, date, time_text = field("_p", 0), field("_p", 1), field("_p", 2)
    return parsed.select(
        *lines.columns,
        resid.alias("resid"),
        date.alias("date"),
        time_text.alias("time"),
        reading_time(date, time_text).alias("reading_time"),
        *MEASURES,
        F.concat(resid, F.lit("_"), date, F.lit(" "), time_text).alias("row_key"),
        reason.alias("reject_reason"),
    )


def good_readings(lines: DataFrame) -> DataFrame:
    return keep_rows(parse_sensor_lines(lines), F.col("reject_reason").isNull())


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, LINES)


def run_file_parse(lines: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame, dict]:
    """Parses every line once and writes readings and quarantine in the same pass.

    Output is one Parquet table partitioned by ``status`` (``good`` or
    ``quarantine``); the counts are observed during that write rather than
    by a second scan. Returns the good readings, the quarantine
    (``line_id, line, reason``) and the counts.
    """
    spark = lines.sparkSession
    parsed = parse_sensor_lines(lines).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    )
    obs = Observation("sensor_parse")
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("good"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined"),
    )
    observed.select(*READING_COLUMNS, "line", "reject_reason", "status").write.partitionBy("status").mode(
        "errorifexists"
    ).parquet(out_path)
    stored = spark.read.parquet(out_path)
    good = stored.where(F.col("status") == "good").select(*READING_COLUMNS)
    bad = stored.where(F.col("status") == "quarantine").select("line_id", "line", F.col("reject_reason").alias("reason"))
    return good, bad, obs.get


def sensor_file_parse(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed readings of every good sensor line, malformed lines set aside in a quarantine."""
    good, _, _ = run_file_parse(_lines(spark, data_dir), out_path or fresh_folder(spark, "sensor-parse"))
    return good


def sensor_daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, low-pressure alerts and lowest psi (NaN ignored) per sensor and date text."""
    good = good_readings(_lines(spark, data_dir))
    psi = F.col("psi")
    return good.groupBy("resid", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(psi < LOW_PSI).alias("alerts"),
        F.min(F.when(~F.isnan(psi), psi)).alias("psi_min"),
    )


def sensor_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and late lines per sensor and date, late meaning it arrived over 24 hours after its reading."""
    good = good_readings(_lines(spark, data_dir))
    late = F.col("arrived_at").cast("timestamp_ntz") > F.col("reading_time") + F.expr("INTERVAL 24 HOURS")
    return good.groupBy("resid", "date").agg(
        F.count(F.lit(1)).alias("good_lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
    )


def sensor_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest good reading of every sensor: newest reading time, then latest arrival, then line id."""
    good = good_readings(_lines(spark, data_dir)).where(F.col("reading_time").isNotNull())
    latest = good.groupBy("resid").agg(
        F.max_by(
            F.struct("line_id", "reading_time", *MEASURES),
            F.struct("reading_time", "arrived_at", "line_id"),
        ).alias("r")
    )
    return latest.select("resid", "r.line_id", "r.reading_time", *[f"r.{m}" for m in MEASURES])


def sensor_psi_by_date_range(spark: SparkSession, data_dir: str, first: str = "2024-03-09", last: str = "2024-03-10") -> DataFrame:
    """Readings, mean psi (NaN ignored) and alerts per sensor over calendar days ``first``..``last``."""
    good = good_readings(_lines(spark, data_dir))
    day = F.try_to_date(F.col("date"), "M/d/yy")
    scoped = good.where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    psi = F.col("psi")
    return scoped.groupBy("resid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(~F.isnan(psi), psi)).alias("psi_avg"),
        F.count_if(psi < LOW_PSI).alias("alerts"),
    )


def sensor_row_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line numbered 1, 2, 3, ... in arrival order (arrival time, then line id), gapless."""
    lines = _lines(spark, data_dir).select("line_id", "arrived_at")
    return global_row_numbers(lines, ["arrived_at", "line_id"]).select("line_id", "row_no")


def alert_rows(parsed: DataFrame) -> DataFrame:
    """Key and psi of good readings below the low-pressure threshold (NaN and 5.0 are not alerts)."""
    alerts = keep_rows(parsed, F.col("reject_reason").isNull() & (F.col("psi") < LOW_PSI))
    return alerts.select("line_id", "row_key", "psi")


def sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the stream alert rule: one row per good line with psi below 5.0."""
    return alert_rows(parse_sensor_lines(_lines(spark, data_dir)))


def sensor_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed sensor lines per source file and reason."""
    parsed = parse_sensor_lines(_lines(spark, data_dir))
    bad = keep_rows(parsed, F.col("reject_reason").isNotNull())
    return bad.groupBy("source_file", F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def sensor_conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys (sensor, date, minute) whose good lines disagree on the measures.

    The stored table keeps one value per key, so these are the readings where
    the last write silently replaced a different one. Counted in two keyed
    aggregations: distinct measure tuples per key, then tuples per key.
    """
    good = good_readings(_lines(spark, data_dir))
    per_variant = good.groupBy("row_key", *MEASURES).agg(F.count(F.lit(1)).alias("c"))
    per_key = per_variant.groupBy("row_key").agg(
        F.sum("c").cast("bigint").alias("readings"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("variants") >= 2)


def _finite_psi(readings: DataFrame) -> DataFrame:
    return readings.where(F.abs("psi") < float("inf"))  # NaN counts as greater than infinity


def hourly_series(readings: DataFrame) -> DataFrame:
    """(resid, hour, readings, psi) for every hour between the first and the last of each sensor in ``readings`` (resid, reading_time, psi).

    ``psi`` is the mean of the hour, or that of the latest earlier hour with
    readings. Readings are reduced to their hours first; only those are put in
    order per sensor.
    """
    time = F.col("reading_time")
    hour = F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), F.lit(0), F.lit(0))
    read = readings.groupBy("resid", hour.alias("read_at")).agg(F.count(F.lit(1)).alias("n"), F.avg("psi").alias("psi"))
    one = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(F.lead("read_at").over(Window.partitionBy("resid").orderBy("read_at")) - one, F.col("read_at"))
    hours = read.withColumn("until", until).withColumn("hour", F.explode(F.sequence("read_at", "until", one)))
    return hours.select("resid", "hour", F.when(F.col("hour") == F.col("read_at"), F.col("n")).otherwise(0).alias("readings"), "psi")


def sensor_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular hourly pressure series of every sensor, gaps carrying the last known value forward."""
    return hourly_series(_finite_psi(good_readings(_lines(spark, data_dir))).where(F.col("reading_time").isNotNull()))


def pressure_outliers(readings: DataFrame) -> DataFrame:
    """Those of ``readings`` (line_id, resid, psi) that are far from what their sensor usually reports.

    Usual is the median, and far is measured by the median distance from it
    (``mad``), which outliers cannot stretch as they do a standard deviation.
    """
    readings = cut_lineage(readings.select("line_id", "resid", "psi"))
    placed = readings.join(medians(readings, ["resid"], "psi", "median_psi"), "resid").withColumn("distance", F.abs(F.col("psi") - F.col("median_psi")))
    spread = medians(placed, ["resid"], "distance", "mad")
    far = placed.join(spread, "resid").where(F.col("distance") > FAR_IN_MEDIAN_DISTANCES * F.col("mad"))
    return far.select("line_id", "resid", "psi", "median_psi", "mad")


def sensor_pressure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect pressure readings, high or low, with their sensor's median and median distance."""
    return pressure_outliers(_finite_psi(good_readings(_lines(spark, data_dir))))
