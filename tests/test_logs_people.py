"""Access log, key/value lines and people jobs against plain Python or DuckDB readings."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tessera.plans import access_log as al
from tessera.plans import kv_table as kv
from tessera.plans import people as pp

from conftest import duck_over
from helpers import assert_same

WS = " \t\n\x0b\f\r"


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_access(line):
    f = line.split("\t")
    if len(f) < 2:
        return None
    t = f[0].strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t) or not -(2**63) <= int(t) < 2**63:
        return None
    inst = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(t))
    return f, t, inst


def _access(data_dir):
    out = []
    for r in pq.read_table(f"{data_dir}/access_log.parquet").to_pylist():
        p = parse_access(r["line"])
        out.append((r, p))
    return out


def test_import(spark, data_dir, tmp_path):
    stored, quarantine, counts = al.run_import(spark.read.parquet(f"{data_dir}/access_log.parquet"), str(tmp_path))
    best = {}
    bad = 0
    for r, p in _access(data_dir):
        if p is None:
            bad += 1
            continue
        f, t, inst = p
        key = f"{f[1]}:{inst.strftime('%Y%m%d%H%M%S')}"
        if key not in best or r["line_id"] > best[key][0]:
            best[key] = (r["line_id"], t)
    got = {r.row_key: r.date for r in stored.collect()}
    assert got == {k: v[1] for k, v in best.items()}
    assert quarantine.count() == bad == counts["bad_lines"]


def _int(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None


def test_traffic_status_reach(spark, data_dir):
    traffic = defaultdict(lambda: [0, None, None])
    status = Counter()
    reach = defaultdict(set)
    for r, p in _access(data_dir):
        if p is None:
            continue
        f, t, inst = p
        g = lambda i: f[i] if len(f) > i else None
        x = traffic[(f[1], inst.date())]
        x[0] += 1
        for j, i in ((1, 7), (2, 8)):
            v = _int(g(i))
            if v is not None:
                x[j] = (x[j] or 0) + v
        status[(g(3), g(9))] += 1
        if g(3) is not None:
            reach[(g(3), inst.date())].add(f[1])
    got = {(r.subscriber, r.day): [r.requests, r.up_bytes, r.down_bytes] for r in al.subscriber_daily_traffic(spark, data_dir).collect()}
    assert got == dict(traffic)
    got = {(r.host, r.status): r.n for r in al.host_status_summary(spark, data_dir).collect()}
    assert got == dict(status)
    got = {(r.host, r.day): r.subscribers_approx for r in al.subscriber_reach_approx(spark, data_dir).collect()}
    assert set(got) == set(reach)
    for k, subs in reach.items():
        n = len(subs)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


KV_CASES = [
    (kv.kv_key_counts, kv.KV_KEY_COUNTS_SQL),
    (kv.kv_join_records, kv.KV_JOIN_RECORDS_SQL),
    (kv.kv_small_keys_sorted, kv.KV_SMALL_KEYS_SORTED_SQL),
    (kv.kv_lines_as_strings, kv.KV_LINES_AS_STRINGS_SQL),
    (kv.table_to_ranking, kv.TABLE_TO_RANKING_SQL),
    (kv.kv_table_load, kv.KV_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", KV_CASES, ids=[c[0].__name__ for c in KV_CASES])
def test_kv_matches_sql(spark, data_dir, fn, sql):
    assert_same(fn(spark, data_dir), duck_over(data_dir, ["kv_lines"]), sql)


def test_kv_sorted_and_reload(spark, small_dir, tmp_path):
    keys = [r.key for r in kv.kv_small_keys_sorted(spark, small_dir).collect()]
    assert keys == sorted(keys)
    lines = spark.read.parquet(f"{small_dir}/kv_lines.parquet")
    n1 = kv.load_into_table(spark, lines, "kv_reload_test", str(tmp_path / "t"))
    n2 = kv.load_into_table(spark, lines, "kv_reload_test", str(tmp_path / "t"))
    assert n1 == n2 == lines.count()
    assert spark.table("kv_reload_test").count() == 2 * n1


def _people(data_dir):
    def reject(_):
        raise ValueError
    out = {}
    for r in pq.read_table(f"{data_dir}/people_lines.parquet").to_pylist():
        line = r["line"]
        if line.strip("".join(chr(c) for c in range(0x21)) + "\x7f") == "":
            continue
        try:
            obj = json.loads(line, parse_constant=reject)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[r["line_id"]] = (None, None)
            continue
        name = obj.get("name")
        age = obj.get("age")
        name = name if isinstance(name, str) else None
        age = age if isinstance(age, int) and not isinstance(age, bool) and -(2**63) <= age < 2**63 else None
        out[r["line_id"]] = (name, age)
    return out


def test_people(spark, data_dir, tmp_path):
    want = _people(data_dir)
    got = {r.line_id: (r.name, r.age) for r in pp.people_scan_json(spark, data_dir).collect()}
    assert got == want
    out = str(tmp_path / "people")
    pp.people_to_parquet(spark, data_dir, out)
    again = pp.people_to_parquet(spark, data_dir, out)
    assert {r.line_id: (r.name, r.age) for r in again.collect()} == want
    assert {r.line_id: r.age_plus_one for r in pp.people_age_next_year(spark, data_dir).collect()} == {
        k: (a + 1 if a is not None else None) for k, (n, a) in want.items()}
    assert {r.line_id for r in pp.people_adults(spark, data_dir).collect()} == {k for k, (n, a) in want.items() if a is not None and a > 21}
    assert {r.line_id: r.label for r in pp.people_teenager_labels(spark, data_dir).collect()} == {
        k: f"Name: {n if n is not None else 'null'}" for k, (n, a) in want.items() if a is not None and 13 <= a <= 19}
    assert {r.age: r.n for r in pp.people_age_counts(spark, data_dir).collect()} == dict(Counter(a for n, a in want.values()))
    maps = {r.line_id: r.fields for r in pp.people_row_maps(spark, data_dir).collect()}
    assert maps == {k: {"name": n, "age": str(a) if a is not None else None} for k, (n, a) in want.items()}
