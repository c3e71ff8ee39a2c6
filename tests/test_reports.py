"""Series, outliers, peaks, response times, affinities and audits against plain Python or SQL. Literal rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tessera.operators.cells import changed_cells
from tessera.operators.quantiles import medians, percentile_rank, values_at_ranks
from tessera.plans import access_log, interface_log, orders, sensor_audit, sensor_cells, sensor_lines

from conftest import duck_over
from helpers import assert_same
from test_sensor_lines import _good, _ts
from test_sessions_incidents import plain_sessions

HOUR = 3_600_000


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query,sql,table", [
    (interface_log.interface_response_times, interface_log.INTERFACE_RESPONSE_TIMES_SQL, "interface_log"),
    (orders.item_affinity, orders.ITEM_AFFINITY_SQL, "order_rows"),
    (sensor_cells.sensor_cell_changes, sensor_cells.SENSOR_CELL_CHANGES_SQL, "sensor_cells"),
])
def test_matches_sql(spark, data_dir, query, sql, table):
    assert_same(query(spark, data_dir), duck_over(data_dir, [table]), sql)


@pytest.mark.parametrize("partitions", [1, 8])
def test_exact_quantiles(spark, partitions):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", None, "b"]), draw.choice([None, *range(40)])) for _ in range(700)] + [("one", 5), ("none", None)]
    groups = defaultdict(list)
    for group, value in rows:
        if value is not None:
            groups[group].append(value)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    table = spark.createDataFrame(rows, "g string, v int")
    assert {r.g: r.m for r in medians(table, ["g"], "v", "m").collect()} == {g: statistics.median(v) for g, v in groups.items()}
    found = values_at_ranks(table.groupBy("g", "v").count().withColumnRenamed("count", "n"), ["g"], "v", {"p": percentile_rank(95)})
    assert {r.g: r.p for r in found.collect()} == {g: sorted(v)[math.ceil(len(v) * 95 / 100) - 1] for g, v in groups.items()}
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hourly_series(spark, data_dir):
    hours = defaultdict(lambda: defaultdict(list))
    for _, (resid, date, time, measures) in _good(data_dir):
        at = _ts(date, time)
        if at and math.isfinite(measures[4]):
            hours[resid][at.replace(minute=0)].append(measures[4])
    want = {}
    for resid, read in hours.items():
        at, last = min(read), None
        while at <= max(read):
            last = statistics.fmean(read[at]) if at in read else last
            want[resid, at] = (len(read.get(at, [])), pytest.approx(last))
            at += dt.timedelta(hours=1)
    assert {(r.resid, r.hour): (r.readings, r.psi) for r in sensor_lines.sensor_hourly_series(spark, data_dir).collect()} == want


def test_pressure_outliers(spark, data_dir):
    sensors = defaultdict(list)
    for line, (resid, _, _, measures) in _good(data_dir):
        if math.isfinite(measures[4]):
            sensors[resid].append((line["line_id"], measures[4]))
    want = {}
    for resid, read in sensors.items():
        middle = statistics.median(psi for _, psi in read)
        mad = statistics.median(abs(psi - middle) for _, psi in read)
        want |= {line: (resid, psi, middle, mad) for line, psi in read if abs(psi - middle) > 4.4478 * mad}
    got = {r.line_id: tuple(r)[1:] for r in sensor_lines.sensor_pressure_outliers(spark, data_dir).collect()}
    assert got == want and want


def test_steady_sensor_reports_every_change(spark):
    readings = spark.createDataFrame([(i, "s", 7.0) for i in range(5)] + [(9, "s", 7.5)], "line_id long, resid string, psi double")
    assert [tuple(r) for r in sensor_lines.pressure_outliers(readings).collect()] == [(9, "s", 7.5, 7.0, 0.0)]


def plain_peaks(sessions: list[tuple]) -> dict:
    found = {}
    for ms in sorted({s for s, _ in sessions} | {h for s, e in sessions for h in range(s - s % HOUR + HOUR, e + 1, HOUR)}):
        level = sum(s <= ms <= e for s, e in sessions)
        if level > found.get(ms - ms % HOUR, (0, 0))[0]:
            found[ms - ms % HOUR] = (level, ms)
    return found


@pytest.mark.parametrize("partitions", [1, 8])
def test_peak_load(spark, partitions):
    draw = random.Random(4)
    sessions = [(s := draw.randrange(-5 * HOUR, 40 * HOUR, 60_000), s + draw.choice([0, 60_000, HOUR, 4 * HOUR])) for _ in range(200)]
    sessions += [(100 * HOUR, 101 * HOUR), (101 * HOUR, 101 * HOUR), (2**63 - 1, 2**63 - 1)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = access_log.peak_load(spark.createDataFrame(sessions, "started_ms long, ended_ms long"))
    assert {r.hour_ms: (r.peak, r.peak_ms) for r in found.collect()} == plain_peaks(sessions)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    first = spark.createDataFrame([(-(2**63), -(2**63))], "started_ms long, ended_ms long")
    assert [tuple(r) for r in access_log.peak_load(first).collect()] == [(None, 1, -(2**63))]


def test_peak_load_of_the_log(spark, data_dir):
    lines = access_log.good_access_lines(spark.read.parquet(f"{data_dir}/access_log.parquet")).selectExpr("_f[1]", "epoch_ms", "get(_f, 3)")
    sessions = [(s[1], s[2]) for s in plain_sessions([tuple(r) for r in lines.collect()])]
    got = {r.hour_ms: (r.peak, r.peak_ms) for r in access_log.subscriber_peak_load(spark, data_dir).collect()}
    assert got == plain_peaks(sessions)


def test_changes_bring_a_copy_up_to_date(spark):
    rows = [("a", 1, b"1"), ("a", 5, b"2"), ("b", 1, b"1"), ("b", 6, b"1"), ("c", 7, b"3"), ("c", 7, b"\xff"), ("d", 11, b"4"), ("e", 2, b"9")]
    cells = spark.createDataFrame([(k, "f", "q", value, version) for k, version, value in rows], "row_key string, family string, qualifier string, value binary, version long")
    got = {(r.row_key, r.old_value and bytes(r.old_value), bytes(r.value), r.version) for r in changed_cells(cells, 4, 10).collect()}
    assert got == {("a", b"1", b"2", 5), ("c", None, b"\xff", 7)}


def test_reconciliation(spark, data_dir, tmp_path):
    files, stored = {}, {}
    for line, (resid, date, time, measures) in sorted(_good(data_dir), key=lambda g: (g[0]["arrived_at"], g[0]["line_id"])):
        files |= {(f"{resid}_{date} {time}", m): v for m, v in zip(sensor_lines.MEASURES, measures)}
    for c in sorted(pq.read_table(f"{data_dir}/sensor_cells.parquet").to_pylist(), key=lambda c: (c["version"], c["value"])):
        if c["family"] == "data" and c["qualifier"] in sensor_lines.MEASURES:
            stored[c["row_key"], c["qualifier"]] = struct.unpack(">d", c["value"])[0] if len(c["value"]) == 8 else None
    want, differing = Counter(), set()
    for key in files.keys() | stored.keys():
        a, b = files.get(key), stored.get(key)
        same = a == b or (a is not None and b is not None and math.isnan(a) and math.isnan(b))
        case = "only_stored" if key not in files else "only_in_files" if key not in stored else "equal" if same else "different"
        want[key[0].split(" ")[0], case] += 1
        if case != "equal":
            differing.add((*key, case))
    tables = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("sensor_lines", "sensor_cells"))
    counts, findings = sensor_audit.reconcile(*tables, str(tmp_path / "audit"))
    got = {(r.day_key, case): r[case] for r in counts.collect() for case in sensor_audit.CASES if r[case]}
    assert got == dict(want)
    assert {(r.row_key, r.qualifier, r.finding) for r in findings.collect()} == differing


def test_reconciliation_of_single_values(spark):
    """Readings stored in part, twice, with odd widths, or on one side only; they cross the network whole."""
    ten, one = struct.pack(">d", 10.0), struct.pack(">d", 1.0)
    text = [(1, "a,3/1/24,0:01,10,10,10,10,10,10"), (2, "a,3/1/24,0:02,1,1,1,1,1,1"), (3, "a,3/1/24,0:02,10,10,10,10,4,10"), (4, "b,3/1/24,0:01,1,1,1,1,1,1"), (5, "no reading")]
    lines = spark.createDataFrame([(i, dt.datetime(2024, 3, 1), line) for i, line in text], "line_id long, arrived_at timestamp_ntz, line string")
    stored = [("a_3/1/24 0:01", "hz", ten, 1), ("a_3/1/24 0:01", "disp", one, 1), ("a_3/1/24 0:01", "flo", b"10", 1), ("a_3/1/24 0:01", "psi", None, 1)]
    stored += [("a_3/1/24 0:02", "hz", one, 1), ("a_3/1/24 0:02", "hz", ten, 2), ("a_3/1/24 0:02", "hz", ten, 2), ("c", "hz", None, 1), (None, "hz", one, 1), ("b_3/1/24 0:01", None, one, 1)]
    cells = spark.createDataFrame([(k, "data", q, v, version) for k, q, v, version in stored], "row_key string, family string, qualifier string, value binary, version long")
    compared = sensor_audit.compared_values(lines, cells)
    got = {(r.row_key, r.qualifier): (r.in_files, r.stored, r.finding) for r in compared.collect()}
    files = {"a_3/1/24 0:01": 10.0, "a_3/1/24 0:02": 10.0, "b_3/1/24 0:01": 1.0}
    want = {(key, m): (value, None, "only_in_files") for key, value in files.items() for m in sensor_lines.MEASURES}
    want["a_3/1/24 0:02", "psi"] = (4.0, None, "only_in_files")
    want |= {("a_3/1/24 0:01", m): (10.0, value, "different") for m, value in (("disp", 1.0), ("flo", None), ("psi", None))}
    want |= {(key, "hz"): (10.0, 10.0, "equal") for key in ("a_3/1/24 0:01", "a_3/1/24 0:02")}
    want |= {("c", "hz"): (None, None, "only_stored"), (None, "hz"): (None, 1.0, "only_stored")}
    assert got == want and compared.count() == len(want)
    plan = compared._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate") < plan.index("Join") and plan.count("Generate") == 1
