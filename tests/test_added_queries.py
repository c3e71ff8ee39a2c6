"""Queries added beyond the store's basic reads: rank ranges, numeric list sorts, global views, quarantine reports."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tessera.plans import access_log, commands, people, sensor_lines

from test_commands import _lists, _log, _scores
from test_logs_people import parse_access
from test_sensor_lines import parse


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rank_range(spark, data_dir):
    z = _scores(_log(data_dir))
    want = set()
    for k, v in z.items():
        order = sorted(v, key=lambda m: (v[m], m.encode()))
        n = len(order)
        for i in range(max(1, 0), min(3, n - 1) + 1):
            want.add((k, i, order[i]))
    got = {(r.key, r.rank, r.member) for r in commands.zset_rank_range(spark, data_dir).collect()}
    assert got == want


def test_negative_rank_bounds(spark, data_dir):
    z = _scores(_log(data_dir))
    got = {(r.key, r.rank) for r in commands.zset_rank_range(spark, data_dir, start=-2, stop=-1).collect()}
    want = {(k, i) for k, v in z.items() for i in range(max(len(v) - 2, 0), len(v))}
    assert got == want


NUM = re.compile(r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$")


def test_numeric_sort(spark, data_dir):
    lists = _lists(_log(data_dir), False)
    got = commands.list_numeric_sort(spark, data_dir).collect()
    rejected = {r.key for r in got if r.rejected}
    ranked = {(r.key, r.rank): r.value for r in got if not r.rejected}
    for k, vs in lists.items():
        if all(NUM.match(v) for v in vs):
            order = [v for _, v in sorted(((float(v), i), v) for i, v in enumerate(vs))]
            assert [ranked[(k, i)] for i in range(len(vs))] == order
        else:
            assert k in rejected


def test_global_view(spark, data_dir):
    got = sorted(tuple(r) for r in people.people_global_view(spark, data_dir).collect())
    assert got == sorted(tuple(r) for r in people.people_adults(spark, data_dir).collect())


def test_quarantine_summaries(spark, data_dir):
    bad = Counter()
    for r in pq.read_table(f"{data_dir}/sensor_lines.parquet").to_pylist():
        if parse(r["line"]) is None:
            bad[r["source_file"]] += 1
    got = Counter()
    for r in sensor_lines.sensor_quarantine_summary(spark, data_dir).collect():
        got[r.source_file] += r.lines
    assert got == bad
    bad = Counter()
    for r in pq.read_table(f"{data_dir}/access_log.parquet").to_pylist():
        if parse_access(r["line"]) is None:
            bad[r["source_file"]] += 1
    got = Counter()
    for r in access_log.access_quarantine_summary(spark, data_dir).collect():
        got[r.source_file] += r.lines
    assert got == bad


def test_conflicting_readings(spark, data_dir):
    per = {}
    for r in pq.read_table(f"{data_dir}/sensor_lines.parquet").to_pylist():
        g = parse(r["line"])
        if g is None:
            continue
        key = f"{g[0]}_{g[1]} {g[2]}"
        vals = tuple("NaN" if v != v else v for v in g[3])
        per.setdefault(key, Counter())[vals] += 1
    want = {k: (sum(c.values()), len(c)) for k, c in per.items() if len(c) >= 2}
    got = {r.row_key: (r.readings, r.variants) for r in sensor_lines.sensor_conflicting_readings(spark, data_dir).collect()}
    assert got == want


def test_retry_and_failure_reports(spark, data_dir):
    from conftest import duck_over
    from helpers import assert_same
    from tessera.plans import interface_log, messages

    con = duck_over(data_dir, ["topic_messages", "interface_log"])
    assert_same(messages.message_retry_counts(spark, data_dir), con, messages.MESSAGE_RETRY_COUNTS_SQL)
    assert_same(interface_log.interface_failure_codes(spark, data_dir), con, interface_log.INTERFACE_FAILURE_CODES_SQL)


def test_partition_lateness(spark, data_dir):
    from conftest import duck_over
    from helpers import assert_same
    from tessera.plans import interface_log

    con = duck_over(data_dir, ["interface_log"])
    assert_same(interface_log.interface_partition_lateness(spark, data_dir), con, interface_log.INTERFACE_PARTITION_LATENESS_SQL)
