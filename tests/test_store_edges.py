"""Store semantics on a small command log built here, checked against the sequential replays."""

import datetime as dt

from tessera.operators import keyed, renames
from tessera.plans import sensor_lines

from test_commands import _lists, _scores, replay_strings

T0 = dt.datetime(2024, 3, 19, 12, 0, 0)

# made-up commands exercising the edge cases; amounts, TTLs and values are invented for the test
COMMANDS = [
    (1, "SET", "user:1", None, "a", None, None),
    (2, "del", "user:1", None, None, None, None),
    (3, "set", "user:1", None, "b", None, None),
    (4, "SET", "user:2", None, "x", None, 43200),
    (5, "SET", "user:3", None, "y", None, None),
    (6, "RENAME", "user:2", "user:3", None, None, None),
    (7, "RENAME", "user:9", "user:1", None, None, None),
    (8, "RENAME", "user:3", "user:4", None, None, None),
    (9, "SETNX", "user:4", None, "z", None, None),
    (10, "SETNX", "user:5", None, "w", None, None),
    (11, "EXPIRE", "user:5", None, None, None, 43200),
    (12, "ZADD", "rank:t", "m1", None, 1.0, None),
    (13, "ZADD", "rank:t", "m2", None, 1.0, None),
    (14, "ZADD", "rank:t", "m0", None, 1.0, None),
    (15, "ZINCRBY", "rank:t", "m3", None, 2.0, None),
    (16, "ZREM", "rank:t", "m1", None, None, None),
    (17, "ZINCRBY", "rank:t", "m1", None, 0.5, None),
    (18, "RPUSH", "queue:a", None, "v1", None, None),
    (19, "RPUSH", "queue:a", None, "v2", None, None),
    (20, "LPUSH", "queue:a", None, "v0", None, None),
    (21, "LSET", "queue:a", None, "edited", -1.0, None),
    (22, "LSET", "queue:a", None, "never", -9.0, None),
    (23, "RPUSH", "queue:a", None, "v2", None, None),
    (24, "LREM", "queue:a", None, "v2", -1.0, None),
    (24, "LREM", "queue:a", None, "v2", -1.0, None),
]


def _log(spark):
    rows = [(seq, T0 + dt.timedelta(minutes=seq), cmd, key, field, value, amount, ttl)
            for seq, cmd, key, field, value, amount, ttl in COMMANDS]
    schema = "seq long, ts timestamp_ntz, cmd string, key string, field string, value string, amount double, ttl_s long"
    return spark.createDataFrame(rows, schema)


def _py_log():
    seen = {}
    for seq, cmd, key, field, value, amount, ttl in COMMANDS:
        seen.setdefault(seq, {"seq": seq, "ts": T0 + dt.timedelta(minutes=seq), "cmd": cmd, "op": cmd.upper(),
                              "key": key, "field": field, "value": value, "amount": amount, "ttl_s": ttl})
    return [seen[s] for s in sorted(seen)]


def test_strings_renames_and_setnx(spark):
    log = _log(spark)
    cur, _ = replay_strings(_py_log())
    assert {r.key: r.value for r in keyed.latest_values(log).collect()} == cur == {"user:1": "b", "user:2": "x", "user:3": "y"}
    renamed = {r.key: r.value for r in renames.renamed_values(log).collect()}
    # user:2 moved onto user:3 (overwriting y), then user:3 moved to user:4; the rename from empty user:9 changes nothing
    assert renamed == {"user:1": "b", "user:4": "x"}
    nx = {r.key: (r.value, r.ignored_setnx) for r in keyed.conditional_values(log).collect()}
    assert nx["user:5"] == ("w", 0) and nx["user:1"] == ("b", 0)


def test_expiry_exactly_at_instant_is_gone(spark):
    log = _log(spark)
    as_of = (T0 + dt.timedelta(minutes=4, hours=12)).strftime("%Y-%m-%d %H:%M:%S")
    alive = {r.key: r.seconds_left for r in keyed.retention_as_of(log, as_of).collect()}
    assert "user:2" not in alive
    assert alive["user:5"] == (T0 + dt.timedelta(minutes=11, hours=12) - (T0 + dt.timedelta(minutes=4, hours=12))).seconds


def test_tied_scores_and_removed_then_incremented(spark):
    scores = keyed.score_table(_log(spark))
    got = {(r.member): r.score for r in scores.collect()}
    assert got == _scores(_py_log())["rank:t"] == {"m2": 1.0, "m0": 1.0, "m3": 2.0, "m1": 0.5}
    ranks = {r.member: (r.rank, r.rev_rank) for r in keyed.score_ranks(scores).collect()}
    assert ranks == {"m1": (0, 3), "m0": (1, 2), "m2": (2, 1), "m3": (3, 0)}


def test_list_edits_and_out_of_range_positions(spark):
    log = _log(spark)
    edited = {r.pos: r.value for r in keyed.edited_lists(log).collect()}
    want = _lists(_py_log(), True)["queue:a"]
    assert [edited[i] for i in range(len(edited))] == want == ["v0", "v1", "edited"]
    plain = keyed.ordered_lists(keyed.list_pushes(log))
    assert keyed.list_slice(plain, -100, -100).count() == 0
    assert [r.value for r in keyed.list_slice(plain, -100, 100).orderBy("pos").collect()] == ["v0", "v1", "v2", "v2"]


def test_sensor_line_edge_cases(spark):
    # made-up sensor lines: exact threshold, NaN, padded and carriage-return fields, a header and a short line
    lines = [
        (1, "f", T0, "S1,3/10/24,1:05,1,2,3,4,5.0,6"),
        (2, "f", T0, "S1,3/10/24,1:06,1,2,3,4,NaN,6"),
        (3, "f", T0, "S1,3/10/24,1:07, 1,2,3,4,4.5,6\r"),
        (4, "f", T0, "resid,date,time,hz,disp,flo,sedPPM,psi,chlPPM"),
        (5, "f", T0, "S1,3/10/24,1:08,1,2"),
        (6, "f", T0, "   "),
        (7, "f", T0, "S1,3/10/24,1:09,1,2,3,4,n/a,6"),
        (8, "f", T0, "S1,13/40/24,25:00,1,2,3,4,1,6"),
    ]
    df = spark.createDataFrame(lines, "line_id long, source_file string, arrived_at timestamp_ntz, line string")
    parsed = {r.line_id: r for r in sensor_lines.parse_sensor_lines(df).collect()}
    assert [parsed[i].reject_reason for i in range(1, 9)] == [None, None, None, "header", "short", "empty", "non_numeric", None]
    assert parsed[3].hz == 1.0 and parsed[3].chlPPM == 6.0 and parsed[8].reading_time is None
    alerts = {r.line_id: r.psi for r in sensor_lines.alert_rows(sensor_lines.parse_sensor_lines(df)).collect()}
    assert alerts == {3: 4.5, 8: 1.0}


def _replay_renames(commands):
    cur = {}
    seen = set()
    for seq, cmd, key, field, value, amount, ttl in commands:
        if seq in seen:
            continue
        seen.add(seq)
        op = cmd.upper()
        if op == "SET" and value is not None:
            cur[key] = value
        elif op == "DEL":
            cur.pop(key, None)
        elif op in ("RENAME", "RENAMENX") and field is not None and field != key and key in cur:
            if op == "RENAMENX" and field in cur:
                continue
            cur[field] = cur.pop(key)
    return cur


def test_rename_if_absent(spark):
    # made-up log: no-overwrite renames onto a held key (skipped) and onto an empty key (moved), chained
    commands = [
        (1, "SET", "user:a", None, "1", None, None),
        (2, "SET", "user:b", None, "2", None, None),
        (3, "RENAMENX", "user:a", "user:b", None, None, None),
        (4, "RENAMENX", "user:a", "user:c", None, None, None),
        (5, "renamenx", "user:c", "user:d", None, None, None),
        (6, "RENAME", "user:b", "user:d", None, None, None),
        (7, "RENAMENX", "user:x", "user:e", None, None, None),
        (8, "SET", "user:e", None, "5", None, None),
        (9, "RENAMENX", "user:d", "user:e", None, None, None),
        (10, "DEL", "user:e", None, None, None, None),
        (11, "RENAMENX", "user:d", "user:e", None, None, None),
    ]
    rows = [(seq, T0, cmd, key, field, value, amount, ttl) for seq, cmd, key, field, value, amount, ttl in commands]
    log = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, cmd string, key string, field string, value string, amount double, ttl_s long")
    got = {r.key: r.value for r in renames.renamed_values(log).collect()}
    assert got == _replay_renames(commands) == {"user:e": "2"}


def test_removal_forms(spark):
    # made-up sets and rankings
    members = spark.createDataFrame([("s", "a"), ("s", "b"), ("s", "c"), ("t", "z")], "key string, member string")
    picked, rest = keyed.pop_sample(members, "42")
    picks = {r.key: r.member for r in picked.collect()}
    left = sorted(tuple(r) for r in rest.collect())
    assert len(picks) == 2 and sorted(left + list(picks.items())) == sorted(tuple(r) for r in members.collect())
    scores = spark.createDataFrame([("r", "m1", 1.0), ("r", "m2", 2.0), ("r", "m3", 3.0), ("r", "m4", 4.0)], "key string, member string, score double")
    assert sorted(r.member for r in keyed.score_band_members(scores, 2.0, 3.0).collect()) == ["m2", "m3"]
    assert sorted(r.member for r in keyed.score_band_members(scores, 2.0, 3.0, remove=True).collect()) == ["m1", "m4"]
    ranks = keyed.score_ranks(scores)
    assert sorted(r.member for r in keyed.rank_range(ranks, 0, -3).collect()) == ["m1", "m2"]
    assert sorted(r.member for r in keyed.rank_range(ranks, 0, -3, remove=True).collect()) == ["m3", "m4"]
