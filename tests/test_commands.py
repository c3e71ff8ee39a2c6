"""Command-log jobs checked against a sequential Python replay of the same log."""

import datetime as dt
import fnmatch
import hashlib
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tessera.plans import commands as q

from conftest import duck_over
from helpers import assert_same


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _log(data_dir):
    rows = pq.read_table(f"{data_dir}/kv_commands.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    out = sorted(seen.values(), key=lambda r: r["seq"])
    for r in out:
        r["op"] = r["cmd"].upper()
    return out


def replay_strings(log):
    cur = {}
    prev = {}
    for r in log:
        if r["op"] == "SET" and r["value"] is not None:
            prev[r["seq"]] = (r["key"], r["value"], cur.get(r["key"]))
            cur[r["key"]] = r["value"]
        elif r["op"] == "DEL":
            cur.pop(r["key"], None)
    return cur, prev


def test_strings(spark, data_dir):
    log = _log(data_dir)
    cur, prev = replay_strings(log)
    assert {r.key: r.value for r in q.latest_value(spark, data_dir).collect()} == cur
    got = {r.seq: (r.key, r.value, r.previous) for r in q.previous_value(spark, data_dir).collect()}
    assert got == prev
    keys = {r["key"] for r in log}
    got = {r.key: (r.value, r.found) for r in q.user_value_lookup(spark, data_dir).collect()}
    assert got == {k: (cur.get(k), k in cur) for k in keys}
    got = {r.key: (r.byte_len, r.head_hex, r.tail_hex) for r in q.string_ranges(spark, data_dir).collect()}
    want = {}
    for k, v in cur.items():
        b = v.encode("utf-8")
        want[k] = (len(b), b[0:5].hex(), b[max(len(b) - 3, 0):].hex())
    assert got == want


def test_conditional(spark, data_dir):
    cur, ignored = {}, Counter()
    for r in _log(data_dir):
        op, k, v = r["op"], r["key"], r["value"]
        if op == "SET" and v is not None:
            cur[k] = v
        elif op == "SETNX" and v is not None:
            if k in cur:
                ignored[k] += 1
            else:
                cur[k] = v
        elif op == "DEL":
            cur.pop(k, None)
    got = {r.key: (r.value, r.ignored_setnx) for r in q.conditional_upsert(spark, data_dir).collect()}
    assert got == {k: (v, ignored[k]) for k, v in cur.items()}


def test_counters_append(spark, data_dir):
    totals = defaultdict(int)
    text = {}
    for r in _log(data_dir):
        if r["op"] == "INCRBY" and r["amount"] is not None:
            totals[(r["key"], None)] += int(r["amount"])
        if r["op"] == "HINCRBY" and r["amount"] is not None and r["field"] is not None:
            totals[(r["key"], r["field"])] += int(r["amount"])
        if r["op"] == "APPEND":
            text[r["key"]] = text.get(r["key"], "") + (r["value"] or "")
    assert {(r.key, r.field): r.total for r in q.counter_totals(spark, data_dir).collect()} == dict(totals)
    assert {r.key: r.text for r in q.ordered_append(spark, data_dir).collect()} == text


def test_retention(spark, data_dir):
    as_of = dt.datetime(2024, 3, 20)
    exp, keys = {}, set()
    for r in _log(data_dir):
        ts = r["ts"].replace(tzinfo=None)
        if ts > as_of:
            continue
        keys.add(r["key"])
        if r["op"] in ("EXPIRE", "SET") and r["ttl_s"] is not None:
            exp[r["key"]] = ts + dt.timedelta(seconds=r["ttl_s"])
        elif (r["op"] == "SET" and r["ttl_s"] is None) or r["op"] == "PERSIST":
            exp[r["key"]] = None
    want = {}
    for k in keys:
        e = exp.get(k)
        if e is None:
            want[k] = (None, None)
        elif e > as_of:
            want[k] = (e, math.floor((e - as_of).total_seconds()))
    got = {r.key: (r.expires_at, r.seconds_left) for r in q.retention_as_of(spark, data_dir).collect()}
    assert got == want


def _kind(op):
    if op in ("SET", "SETNX", "DEL", "APPEND", "INCRBY", "EXPIRE", "PERSIST", "RENAME"):
        return "string"
    if op.startswith("H"):
        return "hash"
    if op.startswith("L") or (op.startswith("R") and op.endswith("PUSH")):
        return "list"
    if op.startswith("S"):
        return "set"
    if op.startswith("Z"):
        return "zset"
    return None


def test_key_search(spark, data_dir):
    last = {}
    for r in _log(data_dir):
        if fnmatch.fnmatchcase(r["key"], "user:1*"):
            last[r["key"]] = _kind(r["op"])
    got = {r.kind: r.keys for r in q.key_search(spark, data_dir).collect()}
    assert got == dict(Counter(last.values()))


def test_rekey(spark, data_dir):
    cur = {}
    for r in _log(data_dir):
        op, k = r["op"], r["key"]
        if op == "SET" and r["value"] is not None:
            cur[k] = r["value"]
        elif op == "DEL":
            cur.pop(k, None)
        elif op == "RENAME" and r["field"] is not None and r["field"] != k and k in cur:
            cur[r["field"]] = cur.pop(k)
    assert {r.key: r.value for r in q.rekey(spark, data_dir).collect()} == cur


def _sets(log):
    members = defaultdict(set)
    for r in log:
        if r["field"] is None:
            continue
        if r["op"] == "SADD":
            members[r["key"]].add(r["field"])
        elif r["op"] == "SREM":
            members[r["key"]].discard(r["field"])
    return {k: v for k, v in members.items() if v}


def test_sets(spark, data_dir):
    sets = _sets(_log(data_dir))
    got = {(r.key, r.member): r.set_size for r in q.set_membership(spark, data_dir).collect()}
    assert got == {(k, m): len(v) for k, v in sets.items() for m in v}
    a, b, c = (sets.get(k, set()) for k in ("tags:0", "tags:1", "tags:2"))
    assert {r.member for r in q.set_intersect(spark, data_dir).collect()} == a & b & c
    assert {r.member for r in q.set_union(spark, data_dir).collect()} == a | b | c
    assert {r.member for r in q.set_difference(spark, data_dir).collect()} == a - b - c
    want = {k: min(v, key=lambda m: (hashlib.md5(("42" + m).encode()).hexdigest(), m)) for k, v in sets.items()}
    assert {r.key: r.member for r in q.set_sample_member(spark, data_dir).collect()} == want


def test_hashes(spark, data_dir):
    h = defaultdict(dict)
    for r in _log(data_dir):
        if r["field"] is None:
            continue
        if r["op"] == "HSET" and r["value"] is not None:
            h[r["key"]][r["field"]] = r["value"]
        elif r["op"] == "HDEL":
            h[r["key"]].pop(r["field"], None)
    h = {k: v for k, v in h.items() if v}
    assert {r.key: dict(r.attrs) for r in q.attribute_maps(spark, data_dir).collect()} == h
    got = {r.key: (r.field_count, list(r.fields), r.has_field, r.field_value) for r in q.attribute_lookup(spark, data_dir).collect()}
    want = {k: (len(v), sorted(v, key=lambda s: s.encode()), "email" in v, v.get("email")) for k, v in h.items()}
    assert got == want


def _lists(log, edits):
    lists = defaultdict(list)
    for r in log:
        op, k, v, a = r["op"], r["key"], r["value"], r["amount"]
        if op == "LPUSH" and v is not None:
            lists[k].insert(0, v)
        elif op == "RPUSH" and v is not None:
            lists[k].append(v)
        elif edits and op == "LSET" and v is not None and a is not None:
            i = int(a)
            i = len(lists[k]) + i if i < 0 else i
            if 0 <= i < len(lists[k]):
                lists[k][i] = v
        elif edits and op == "LREM" and v is not None and a is not None:
            n = int(a)
            hits = [i for i, x in enumerate(lists[k]) if x == v]
            hits = hits[:n] if n > 0 else (hits[n:] if n < 0 else hits)
            lists[k] = [x for i, x in enumerate(lists[k]) if i not in set(hits)]
    return {k: v for k, v in lists.items() if v}


def test_lists(spark, data_dir):
    log = _log(data_dir)
    plain = _lists(log, False)
    assert {(r.key, r.pos): r.value for r in q.ordered_list(spark, data_dir).collect()} == {
        (k, i): v for k, vs in plain.items() for i, v in enumerate(vs)}
    want = {}
    for k, vs in plain.items():
        n = len(vs)
        lo, hi = max(1, 0), min(n - 2, n - 1)
        for i in range(lo, hi + 1):
            want[(k, i)] = vs[i]
    assert {(r.key, r.pos): r.value for r in q.list_slice(spark, data_dir).collect()} == want
    got = {(r.key, r.rank): r.value for r in q.list_sorted_values(spark, data_dir).collect()}
    assert got == {(k, i): v for k, vs in plain.items() for i, v in enumerate(sorted(vs, key=lambda s: s.encode()))}
    edited = _lists(log, True)
    assert {(r.key, r.pos): r.value for r in q.list_edit(spark, data_dir).collect()} == {
        (k, i): v for k, vs in edited.items() for i, v in enumerate(vs)}


def _scores(log):
    z = defaultdict(dict)
    for r in log:
        k, m, a = r["key"], r["field"], r["amount"]
        if m is None:
            continue
        if r["op"] == "ZADD" and a is not None:
            z[k][m] = a
        elif r["op"] == "ZINCRBY" and a is not None:
            z[k][m] = z[k].get(m, 0.0) + a
        elif r["op"] == "ZREM":
            z[k].pop(m, None)
    return {k: v for k, v in z.items() if v}


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_scores(spark, data_dir):
    z = _scores(_log(data_dir))
    got = {(r.key, r.member): (r.score, r.zset_size) for r in q.score_table(spark, data_dir).collect()}
    assert set(got) == {(k, m) for k, v in z.items() for m in v}
    for (k, m), (s, n) in got.items():
        assert _close(s, z[k][m]) and n == len(z[k])
    got = {r.key: r.in_band for r in q.score_band(spark, data_dir).collect()}
    assert got == {k: sum(100 <= s <= 500 for s in v.values()) for k, v in z.items()}
    ranks = {(r.key, r.member): (r.rank, r.rev_rank) for r in q.zset_member_ranks(spark, data_dir).collect()}
    top = {(r.key, r.rev_rank): r.member for r in q.zset_top_k(spark, data_dir).collect()}
    want_top = {}
    for k, v in z.items():
        order = sorted(v, key=lambda m: (v[m], m.encode()))
        for i, m in enumerate(order):
            assert ranks[(k, m)] == (i, len(order) - 1 - i)
        for j, m in enumerate(reversed(order[-10:])):
            want_top[(k, j)] = m
    assert top == want_top
    combined = {r.member: (r.score, r.in_all) for r in q.combine_scores(spark, data_dir).collect()}
    g, r0 = z.get("rank:global", {}), z.get("rank:0", {})
    want = {m: (g.get(m, 0) * 1 + r0.get(m, 0) * 2, m in g and m in r0) for m in set(g) | set(r0)}
    assert set(combined) == set(want)
    for m, (s, both) in want.items():
        assert _close(combined[m][0], s) and combined[m][1] == both


SQL_CASES = [
    (q.latest_value, q.LATEST_VALUE_SQL),
    (q.previous_value, q.PREVIOUS_VALUE_SQL),
    (q.conditional_upsert, q.CONDITIONAL_UPSERT_SQL),
    (q.counter_totals, q.COUNTER_TOTALS_SQL),
    (q.ordered_append, q.ORDERED_APPEND_SQL),
    (q.user_value_lookup, q.USER_VALUE_LOOKUP_SQL),
    (q.set_membership, q.SET_MEMBERSHIP_SQL),
    (q.set_intersect, q.SET_INTERSECT_SQL),
    (q.set_union, q.SET_UNION_SQL),
    (q.set_difference, q.SET_DIFFERENCE_SQL),
    (q.set_sample_member, q.SET_SAMPLE_MEMBER_SQL),
    (q.ordered_list, q.ORDERED_LIST_SQL),
    (q.list_slice, q.LIST_SLICE_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_dir, fn, sql):
    assert_same(fn(spark, data_dir), duck_over(data_dir, ["kv_commands"]), sql)


def test_overwrite_at_pads_with_zero_bytes(spark):
    from tessera.operators.keyed import overwrite_at
    # made-up values: a write inside, one past the end, one into an empty value and a multi-byte one
    rows = [("a", "greenhouse", 3, "ZZ"), ("b", "ab", 5, "x"), ("c", None, 2, "z"), ("d", "héllo", 1, "E")]
    df = spark.createDataFrame(rows, "key string, value string, off int, text string")
    got = {r.key: (bytes(r.value), r.length) for r in overwrite_at(df, "off", "text").collect()}
    assert got["a"] == (b"greZZhouse", 10)
    assert got["b"] == (b"ab\x00\x00\x00x", 6)
    assert got["c"] == (b"\x00\x00z", 3)
    assert got["d"] == (b"hE\xa9llo", 6)


def test_insert_if_all_new(spark):
    from tessera.operators.keyed import insert_if_all_new
    current = spark.createDataFrame([("k1", "v1")], "key string, value string")
    fresh = spark.createDataFrame([("k2", "v2"), ("k3", "v3")], "key string, value string")
    clash = spark.createDataFrame([("k1", "x"), ("k4", "v4")], "key string, value string")
    out, applied = insert_if_all_new(current, fresh)
    assert applied and sorted(tuple(r) for r in out.collect()) == [("k1", "v1"), ("k2", "v2"), ("k3", "v3")]
    out, applied = insert_if_all_new(current, clash)
    assert not applied and [tuple(r) for r in out.collect()] == [("k1", "v1")]
