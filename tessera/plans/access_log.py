"""Access-log import and traffic reports.

``access_log(line_id, source_file, line)`` holds raw tab-separated lines:
epoch milliseconds, subscriber id, access-point MAC, host, site type, up and
down packets, up and down bytes, HTTP status. A line is good when it has at
least two fields and its first field, trimmed of ASCII white space, is a
base-10 64-bit integer. Good lines are stored under
``subscriber:yyyyMMddHHmmss`` (UTC) keys; the others are quarantined with a
reason and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import field, parse_long, strip_ascii_space
from tessera.operators.cells import CellStore
from tessera.operators.ordering import run_starts, running_sums
from tessera.session import fresh_folder
from tessera.sources.tables import keep_rows, read_for_parsing, read_text_lines

LOG = "access_log"
_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000
#: A subscriber who is silent for longer than this begins a new session.
SESSION_GAP_MS = 30 * 60_000
#: The calendar repeats after 400 years.
_CYCLE_MS = 146_097 * _DAY_MS


def utc_text(ms: Column) -> Column:
    """``yyyyMMddHHmmss`` text of an epoch-millisecond instant in UTC, for every 64-bit value.

    The instant is moved by whole calendar cycles into the years from 1970 to
    2369, where timestamps can be formatted, and its year moved back. Years
    have four digits or more, and a minus sign before year 0.
    """
    near = F.pmod(ms, F.lit(_CYCLE_MS))
    seconds = (near.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,3)")
    moved = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    year = F.year(moved) + 400 * F.call_function("div", ms - near, F.lit(_CYCLE_MS))
    return F.concat(F.format_string("%04d", year), F.date_format(moved, "MMddHHmmss"))


def utc_day(ms: Column) -> Column:
    """UTC date of an epoch-millisecond instant; null beyond the dates that exist in Spark."""
    return F.date_from_unix_date(F.floor(ms / F.lit(_DAY_MS)).try_cast("int"))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Every line with its split fields, epoch time, row key and ``reject_reason`` (null when good)."""
    staged = lines.withColumn("_f", F.split("line", "\t", -1))
    time_text = strip_ascii_space(field("_f", 0))
    ms = parse_long(time_text)
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.size("_f") < 2, F.lit("one_field"))
        .when(time_text == "", F.lit("blank_time"))
        .when(ms.isNull(), F.lit("non_numeric"))
    )
    return staged.select(
        *lines.columns,
        "_f",
        time_text.alias("date"),
        ms.alias("epoch_ms"),
        F.concat(field("_f", 1), F.lit(":"), utc_text(ms)).alias("row_key"),
        reason.alias("reject_reason"),
    )


def good_access_lines(lines: DataFrame) -> DataFrame:
    return keep_rows(parse_access_lines(lines), F.col("reject_reason").isNull())


def set_bad_lines_aside(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame, dict]:
    """Writes parsed lines once, good and bad ones apart, and counts them on the way.

    ``parsed`` has ``line_id``, ``line`` and ``reject_reason`` among its
    columns. Returns the good rows, the quarantine (``line_id, line, reason``)
    and the counts ``lines`` and ``bad_lines``.
    """
    bad, obs = F.col("reject_reason").isNotNull(), Observation("parsed_lines")
    status = F.when(bad, F.lit("quarantine")).otherwise(F.lit("good"))
    parsed.withColumn("status", status).observe(
        obs, F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_lines")
    ).write.partitionBy("status").mode("errorifexists").parquet(path)
    stored = parsed.sparkSession.read.parquet(path)
    quarantine = stored.where(F.col("status") == "quarantine").select("line_id", "line", F.col("reject_reason").alias("reason"))
    return stored.where(F.col("status") == "good"), quarantine, obs.get


def run_import(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame, dict]:
    """Imports the log: good lines upserted as ``cf:date`` cells, bad lines quarantined.

    The good rows go to the cell store with the line id as version, so the
    line with the greatest id wins when several share a key. Returns the
    stored ``(row_key, date)`` table, the quarantine and the counts.
    """
    base = root.rstrip("/")
    parsed = parse_access_lines(lines).select("line_id", "line", "row_key", "date", "reject_reason")
    good, quarantine, counts = set_bad_lines_aside(parsed, f"{base}/parsed")
    cells = good.select(
        "row_key", F.lit("cf").alias("family"), F.lit("date").alias("qualifier"), F.col("date").alias("value"),
        F.col("line_id").alias("version"),
    )
    store = CellStore(lines.sparkSession, f"{base}/cells")
    store.append(cells, batch_id=0)
    return store.current().select("row_key", F.col("value").alias("date")), quarantine, counts


def access_log_import(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Imported ``(row_key, date)`` rows of the access log; bad lines go to a quarantine."""
    stored, _, _ = run_import(read_for_parsing(spark, data_dir, LOG), root or fresh_folder(spark, "access-import"))
    return stored


def subscriber_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, up bytes and down bytes per subscriber and UTC day."""
    good = good_access_lines(read_for_parsing(spark, data_dir, LOG))
    return good.groupBy(field("_f", 1).alias("subscriber"), utc_day(F.col("epoch_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(parse_long(field("_f", 7))).alias("up_bytes"),
        F.sum(parse_long(field("_f", 8))).alias("down_bytes"),
    )


def host_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines per host and HTTP status, missing fields forming null groups."""
    good = good_access_lines(read_for_parsing(spark, data_dir, LOG))
    return good.groupBy(field("_f", 3).alias("host"), field("_f", 9).alias("status")).agg(
        F.count(F.lit(1)).alias("n")
    )


def subscriber_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers per host and UTC day, exact for groups of every size.

    Repeats of a subscriber are removed in one keyed aggregation and the rest
    counted in another, so a busy host is spread over its subscribers.
    """
    good = good_access_lines(read_for_parsing(spark, data_dir, LOG))
    visits = good.select(field("_f", 3).alias("host"), utc_day(F.col("epoch_ms")).alias("day"), field("_f", 1).alias("subscriber"))
    return visits.where(F.col("host").isNotNull()).distinct().groupBy("host", "day").agg(F.count("subscriber").alias("subscribers_approx"))


def access_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed access-log lines per source file and reason."""
    parsed = parse_access_lines(read_for_parsing(spark, data_dir, LOG))
    bad = keep_rows(parsed, F.col("reject_reason").isNotNull())
    return bad.groupBy("source_file", F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def sessions(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """(subscriber, started_ms, ended_ms, requests, hosts) of every browsing session in ``visits`` (subscriber, epoch_ms, host).

    A session is a longest run of a subscriber's requests without a gap of
    more than ``gap_ms``. Repeated requests count each time; ``hosts`` is the
    number of distinct hosts, null and empty ones left out. Equal requests are
    counted first; then the requests are cut into ranges of time, so that a
    subscriber with a large share of the log is spread over many tasks.
    """
    requests = visits.groupBy("subscriber", "epoch_ms", "host").agg(F.count("*").alias("n"))
    time = lambda ms: ms.cast("decimal(20,0)")
    runs = run_starts(requests, ["subscriber"], ["epoch_ms", "host"], lambda last: time(F.col("epoch_ms")) - time(last["epoch_ms"]) > gap_ms)
    return runs.groupBy("subscriber", F.col("run.epoch_ms").alias("started_ms")).agg(
        F.max("epoch_ms").alias("ended_ms"),
        F.sum("n").alias("requests"),
        F.count_distinct(F.when(F.col("host") != "", F.col("host"))).alias("hosts"),
    )


def import_sessions(spark: SparkSession, folder: str, root: str | None = None) -> tuple[DataFrame, DataFrame, dict]:
    """Sessions of the text files in ``folder``, the bad lines with their reasons, and the counts of both.

    The parsed lines are kept in a new folder under ``root``.
    """
    parsed = parse_access_lines(read_text_lines(spark, folder)).select(
        "line_id", "line", "reject_reason", field("_f", 1).alias("subscriber"), "epoch_ms", field("_f", 3).alias("host")
    )
    good, quarantine, counts = set_bad_lines_aside(parsed, f"{(root or fresh_folder(spark, 'sessions')).rstrip('/')}/parsed")
    return sessions(good), quarantine, counts


def peak_load(sessions: DataFrame) -> DataFrame:
    """(hour_ms, peak, peak_ms) of every hour with an open session in ``sessions`` (started_ms, ended_ms).

    ``peak`` is the greatest number of sessions open at one millisecond of the
    hour and ``peak_ms`` the first at which it is reached; a session's last
    millisecond still counts. The number open can only rise where a session
    starts, and each hour begins with those still open. An hour that begins
    before the first 64-bit instant is named null.
    """
    hour = lambda ms: F.try_subtract(ms, F.pmod(ms, F.lit(_HOUR_MS)))
    event = lambda ms, opened, closed: F.struct(ms.alias("ms"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    started, ended = F.col("started_ms"), F.col("ended_ms")
    later_hours = F.filter(F.sequence(hour(started), hour(ended), F.lit(_HOUR_MS)), lambda ms: ms > started)
    carried = F.coalesce(F.transform(later_hours, lambda ms: event(ms, 0, 0)), F.array())
    events = sessions.select(F.inline(F.concat(F.array(event(started, 1, 0), event(ended, 0, 1)), carried)))
    moments = events.groupBy("ms").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    levels = running_sums(moments, [], ["ms"], {"before": F.col("opened") - F.col("closed")})
    level = F.col("before") + F.col("opened")
    highest = levels.groupBy(hour(F.col("ms")).alias("hour_ms")).agg(F.min(F.struct((-level).alias("level"), "ms")).alias("top"))
    return highest.select("hour_ms", (-F.col("top.level")).alias("peak"), F.col("top.ms").alias("peak_ms"))


def subscriber_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest number of subscribers browsing at the same moment in each hour, and when it was reached."""
    good = good_access_lines(read_for_parsing(spark, data_dir, LOG))
    return peak_load(sessions(good.select(field("_f", 1).alias("subscriber"), "epoch_ms", field("_f", 3).alias("host"))))
