"""Sensor line jobs checked against a plain Python parser of the same lines."""

import datetime as dt
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tessera.plans import sensor_lines as q

DEC = re.compile(r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$")
STRIP = "".join(chr(c) for c in range(0x21)) + "\x7f"


def _ts(date, time):
    m = re.match(r"^(\d{1,2})/(\d{1,2})/(\d{2})$", date or "")
    t = re.match(r"^([01]?\d|2[0-3]):([0-5]\d)$", time or "")
    if not m or not t:
        return None
    try:
        return dt.datetime(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)), int(t.group(1)), int(t.group(2)))
    except ValueError:
        return None


def parse(line):
    p = line.split(",")
    if len(p) < 9:
        return None
    vals = []
    for i in range(3, 9):
        s = p[i].strip(STRIP)
        if not DEC.match(s):
            return None
        vals.append(float(s))
    return p[0], p[1], p[2], vals


def _good(data_dir):
    out = []
    for r in pq.read_table(f"{data_dir}/sensor_lines.parquet").to_pylist():
        g = parse(r["line"])
        if g:
            out.append((r, g))
    return out


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and (math.isnan(a) or math.isnan(b)):
        return math.isnan(a) and math.isnan(b)
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def test_file_parse_and_quarantine(spark, data_dir, tmp_path):
    good, bad, counts = q.run_file_parse(spark.read.parquet(f"{data_dir}/sensor_lines.parquet"), str(tmp_path / "p"))
    want = {}
    total = 0
    for r in pq.read_table(f"{data_dir}/sensor_lines.parquet").to_pylist():
        total += 1
        g = parse(r["line"])
        if g:
            want[r["line_id"]] = (g[0], g[1], g[2], _ts(g[1], g[2]), *g[3])
    got = {r.line_id: tuple(r)[1:] for r in good.collect()}
    assert set(got) == set(want)
    for k in want:
        assert all(_same(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])
    bad_rows = bad.collect()
    assert len(bad_rows) == total - len(want)
    assert all(r.reason in {"empty", "short", "header", "non_numeric"} for r in bad_rows)
    assert counts["quarantined"] == len(bad_rows) and counts["good"] == len(want)


def test_alert_counts_late_latest_range(spark, data_dir):
    good = _good(data_dir)
    agg = defaultdict(lambda: [0, 0, []])
    late = defaultdict(lambda: [0, 0])
    latest = {}
    rng = defaultdict(lambda: [0, [], 0])
    for r, (resid, date, time, vals) in good:
        psi = vals[4]
        a = agg[(resid, date)]
        a[0] += 1
        a[1] += psi < 5.0
        if not math.isnan(psi):
            a[2].append(psi)
        ts = _ts(date, time)
        lt = late[(resid, date)]
        lt[0] += 1
        arrived = r["arrived_at"].replace(tzinfo=None)
        lt[1] += ts is not None and (arrived - ts) > dt.timedelta(hours=24)
        if ts is not None:
            key = (ts, arrived, r["line_id"])
            if resid not in latest or key > latest[resid][0]:
                latest[resid] = (key, (r["line_id"], ts, *vals))
        m = re.match(r"^(\d{1,2})/(\d{1,2})/(\d{2})$", date)
        if m:
            try:
                day = dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
            except ValueError:
                day = None
            if day and dt.date(2024, 3, 9) <= day <= dt.date(2024, 3, 10):
                x = rng[resid]
                x[0] += 1
                if not math.isnan(psi):
                    x[1].append(psi)
                x[2] += psi < 5.0
    got = {(r.resid, r.date): (r.readings, r.alerts, r.psi_min) for r in q.sensor_daily_alert_counts(spark, data_dir).collect()}
    assert set(got) == set(agg)
    for k, (n, al, ps) in agg.items():
        assert got[k][:2] == (n, al) and _same(got[k][2], min(ps) if ps else None)
    got = {(r.resid, r.date): (r.good_lines, r.late_lines) for r in q.sensor_late_arrivals(spark, data_dir).collect()}
    assert got == {k: tuple(v) for k, v in late.items()}
    got = {r.resid: tuple(r)[1:] for r in q.sensor_latest_reading(spark, data_dir).collect()}
    assert set(got) == set(latest)
    for k, (_, vals) in latest.items():
        assert all(_same(a, b) for a, b in zip(got[k], vals)), k
    got = {r.resid: (r.readings, r.psi_avg, r.alerts) for r in q.sensor_psi_by_date_range(spark, data_dir).collect()}
    assert set(got) == set(rng)
    for k, (n, ps, al) in rng.items():
        assert got[k][0] == n and got[k][2] == al and _same(got[k][1], sum(ps) / len(ps) if ps else None)


def test_row_sequence(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/sensor_lines.parquet").to_pylist()
    order = sorted(rows, key=lambda r: (r["arrived_at"], r["line_id"]))
    want = {r["line_id"]: i + 1 for i, r in enumerate(order)}
    got = {r.line_id: r.row_no for r in q.sensor_row_sequence(spark, data_dir).collect()}
    assert got == want


def test_alert_rule(spark, data_dir):
    want = {r["line_id"]: (f"{g[0]}_{g[1]} {g[2]}", g[3][4]) for r, g in _good(data_dir) if g[3][4] < 5.0}
    got = {r.line_id: (r.row_key, r.psi) for r in q.sensor_alerts(spark, data_dir).collect()}
    assert got == want
