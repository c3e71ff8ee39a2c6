"""Sensor cell jobs checked against a direct Python reading of the same rows."""

import math
import statistics
import struct
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tessera.plans import sensor_cells as q

from helpers import rows_of

MEASURES = q.MEASURES


def _raw(data_dir):
    return pq.read_table(f"{data_dir}/sensor_cells.parquet").to_pylist()


def _decode(b):
    return struct.unpack(">d", b)[0] if len(b) == 8 else None


def _current(rows, pred=lambda r: True):
    best = {}
    for r in rows:
        if not pred(r):
            continue
        k = (r["row_key"], r["family"], r["qualifier"])
        cand = (r["version"], bytes(r["value"]))
        if k not in best or cand > best[k]:
            best[k] = cand
    return best


def _nanmax(vals):
    return float("nan") if any(math.isnan(v) for v in vals) else max(vals)


def _nanmin(vals):
    clean = [v for v in vals if not math.isnan(v)]
    return min(clean) if clean else float("nan")


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_decode_matches_struct(spark, data_dir):
    got = rows_of(q.decode_binary_cells(spark, data_dir), digits=12)
    want = rows_of(spark.createDataFrame([(1,)], "x int").limit(0))
    from collections import Counter
    want = Counter()
    for r in _raw(data_dir):
        v = _decode(bytes(r["value"]))
        v = "NaN" if v is not None and math.isnan(v) else (round(v, 12) if v is not None else None)
        want[(r["row_key"], r["family"], r["qualifier"], r["version"], len(r["value"]), v)] += 1
    assert got == want


def test_upsert_and_bulk(spark, data_dir, tmp_path):
    best = _current(_raw(data_dir))
    want = {k: (v[1].hex(), v[0]) for k, v in best.items()}
    got = {(r.row_key, r.family, r.qualifier): (r.value_hex, r.version) for r in q.upsert_cells(spark, data_dir).collect()}
    assert got == want
    out = str(tmp_path / "bulk")
    bulk = q.write_sorted_bulk(spark, data_dir, out_path=out, files=4)
    assert {(r.row_key, r.family, r.qualifier): (r.value_hex, r.version) for r in bulk.collect()} == want
    ranges = []
    for f in sorted((tmp_path / "bulk").glob("*.parquet")):
        rows = pq.read_table(f).to_pylist()
        if not rows:
            continue
        keys = [(r["row_key"].encode(), r["family"].encode(), r["qualifier"].encode()) for r in rows]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi < b_lo


def test_cells_to_rows(spark, data_dir):
    best = _current(_raw(data_dir))
    rows = defaultdict(dict)
    for (rk, fam, qual), (ver, val) in best.items():
        rows[rk]
        if fam == "data" and qual in MEASURES:
            rows[rk][qual] = _decode(val)
        if fam == "alert" and qual == "psi":
            rows[rk]["alert_psi"] = _decode(val)
    cols = MEASURES + ["alert_psi"]
    got = {r.row_key: tuple(r[c] for c in cols) for r in q.sensor_rows(spark, data_dir).collect()}
    want = {k: tuple(v.get(c) for c in cols) for k, v in rows.items()}
    assert set(got) == set(want)
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b, k


def test_range_alert_psi_scans(spark, data_dir):
    raw = _raw(data_dir)
    start, stop = "TANKFIELD_3/10/24", "TANKFIELD_3/11/24"
    want = sorted((r["row_key"], r["family"], r["qualifier"], bytes(r["value"]).hex(), r["version"])
                  for r in raw if start.encode() <= r["row_key"].encode() < stop.encode())
    got = sorted(tuple(r) for r in q.scan_key_range(spark, data_dir).collect())
    assert got == want and all("3/1/24" not in k[0] for k in got)
    alerts = _current(raw, lambda r: r["family"] == "alert" and r["qualifier"] == "psi")
    got = {r.row_key: r.alert_psi for r in q.scan_alert_family(spark, data_dir).collect()}
    assert set(got) == {k[0] for k in alerts}
    psi = _current(raw, lambda r: r["family"] == "data" and r["qualifier"] == "psi")
    got = {r.row_key: r.psi for r in q.scan_psi_column(spark, data_dir).collect()}
    assert set(got) == {k[0] for k in psi}
    for k, (_, val) in psi.items():
        d = _decode(val)
        assert (d is None and got[k[0]] is None) or (math.isnan(d) and math.isnan(got[k[0]])) or d == got[k[0]]


def test_row_count(spark, data_dir):
    raw = _raw(data_dir)
    r = q.sensor_cells_row_count(spark, data_dir).collect()[0]
    assert r.row_keys == len({x["row_key"] for x in raw})
    assert r.cells == len({(x["row_key"], x["family"], x["qualifier"]) for x in raw})
    assert r.versions == len(raw)


def _daily(data_dir, quals, key_filter=lambda k: True):
    best = _current(_raw(data_dir), lambda r: r["family"] == "data" and r["qualifier"] in quals and key_filter(r["row_key"]))
    per = defaultdict(lambda: defaultdict(list))
    days = set()
    for (rk, fam, qual), (ver, val) in best.items():
        day = rk.split(" ")[0]
        days.add(day)
        d = _decode(val)
        if d is not None:
            per[day][qual].append(d)
    return days, per


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_daily_stats(spark, data_dir):
    days, per = _daily(data_dir, MEASURES)
    got = {r.day_key: r for r in q.sensor_daily_stats(spark, data_dir).collect()}
    assert set(got) == days
    for day in days:
        for m in MEASURES:
            vals = per[day].get(m, [])
            want = (_nanmax(vals), _nanmin(vals), sum(vals) / len(vals)) if vals else (None, None, None)
            have = (got[day][f"{m}max"], got[day][f"{m}min"], got[day][f"{m}avg"])
            assert all(_close(a, b) for a, b in zip(have, want)), (day, m, have, want)


def test_range_stats_and_moments(spark, data_dir):
    start, stop = "TANKFIELD_3/10/24", "TANKFIELD_3/11/24"
    _, per = _daily(data_dir, ["psi"], lambda k: start.encode() <= k.encode() < stop.encode())
    got = {r.day_key: (r.psimax, r.psimin, r.psimean) for r in q.sensor_range_psi_stats(spark, data_dir).collect()}
    want = {d: (_nanmax(v["psi"]), _nanmin(v["psi"]), sum(v["psi"]) / len(v["psi"])) for d, v in per.items() if v.get("psi")}
    assert set(got) == set(want)
    for d in want:
        assert all(_close(a, b) for a, b in zip(got[d], want[d]))
    _, per = _daily(data_dir, ["psi"])
    got = {r.day_key: r for r in q.sensor_psi_moments(spark, data_dir).collect()}
    want = {d: v["psi"] for d, v in per.items() if v.get("psi")}
    assert set(got) == set(want)
    for d, vals in want.items():
        r = got[d]
        assert r.n == len(vals)
        if not any(math.isnan(v) for v in vals):
            assert _close(r.mean, statistics.fmean(vals))
            assert _close(r.stdev, statistics.pstdev(vals))


def test_describe(spark, data_dir):
    _, per = _daily(data_dir, MEASURES)
    got = {r.measure: r for r in q.sensor_describe(spark, data_dir).collect()}
    for m in MEASURES:
        vals = [v for day in per.values() for v in day.get(m, [])]
        r = got[m]
        assert r["count"] == len(vals)
        if vals and not any(math.isnan(v) for v in vals):
            assert _close(r.mean, statistics.fmean(vals))
            assert _close(r.stddev, statistics.stdev(vals) if len(vals) > 1 else None)
            assert r.min == min(vals) and r.max == max(vals)


def test_get_by_keys(spark, data_dir):
    lines = pq.read_table(f"{data_dir}/sensor_lines.parquet").column("line").to_pylist()
    keys = set()
    for ln in lines:
        p = ln.split(",")
        if len(p) >= 3:
            keys.add(f"{p[0]}_{p[1]} {p[2]}")
    want = sorted((r["row_key"], r["family"], r["qualifier"], bytes(r["value"]).hex(), r["version"])
                  for r in _raw(data_dir) if r["row_key"] in keys)
    got = sorted(tuple(r) for r in q.get_by_keys(spark, data_dir).collect())
    assert got == want


def test_stats_cells_match_table(spark, small_dir, tmp_path):
    table = q.sensor_daily_stats(spark, small_dir, store_path=str(tmp_path / "s"))
    from tessera.operators.cells import CellStore
    cells = CellStore(spark, str(tmp_path / "s" / "cells")).current(["stats"]).collect()
    stored = {(c.row_key, c.qualifier): struct.unpack(">d", bytes(c.value))[0] for c in cells}
    want = {}
    for r in table.collect():
        for k, v in r.asDict().items():
            if k != "day_key" and v is not None:
                want[(r.day_key, k)] = v
    assert set(stored) == set(want)
    assert all(_close(stored[k], want[k]) for k in want)
