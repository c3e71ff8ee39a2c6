"""Renamed and expiring values against a replay of the log, command by command. All logs are made up."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from tessera.operators import renames
from tessera.plans import string_store

SCHEMA = "seq long, ts timestamp_ntz, cmd string, key string, field string, value string, ttl_s long"
START = dt.datetime(2024, 3, 1)


def replay(rows: list[dict], as_of: dt.datetime) -> dict[str, tuple]:
    held: dict[str, tuple] = {}
    for r in sorted({r["seq"]: r for r in rows if r["ts"] <= as_of}.values(), key=lambda r: r["seq"]):
        op, key, other, ts, ttl = r["cmd"].upper(), r["key"], r["field"], r["ts"], r["ttl_s"]
        if op not in ("SET", "DEL", "EXPIRE", "PERSIST", "RENAME", "RENAMENX") or (op == "SET" and r["value"] is None) or (op == "EXPIRE" and ttl is None):
            continue
        if op.startswith("RENAME") and other in (None, key):
            continue
        for k in (key, other) if op.startswith("RENAME") else (key,):
            if k in held and held[k][1] is not None and held[k][1] <= ts:
                del held[k]
        if op == "SET":
            held[key] = (r["value"], None if ttl is None else ts + dt.timedelta(seconds=ttl))
        elif op == "DEL":
            held.pop(key, None)
        elif key in held and op in ("EXPIRE", "PERSIST"):
            held[key] = (held[key][0], ts + dt.timedelta(seconds=ttl) if op == "EXPIRE" else None)
        elif key in held and (op == "RENAME" or (op == "RENAMENX" and other not in held)):
            held[other] = held.pop(key)
    left = {k: (v, None if e is None else (e - as_of) // dt.timedelta(seconds=1)) for k, (v, e) in held.items() if e is None or e > as_of}
    return left


def live(spark, rows: list[dict], as_of: dt.datetime) -> dict[str, tuple]:
    log = spark.createDataFrame([tuple(r.get(c) for c in ("seq", "ts", "cmd", "key", "field", "value", "ttl_s")) for r in rows], SCHEMA)
    return {r.key: (r.value, r.seconds_left) for r in renames.live_values(log.repartition(4), str(as_of)).collect()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_store_at_an_instant(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = pq.read_table(f"{folder}/string_commands.parquet").to_pylist()
    got = {r.key: (r.value, r.seconds_left) for r in string_store.live_values_as_of(spark, folder).collect()}
    assert got == replay(rows, dt.datetime(2024, 3, 20)) and any(left is not None for _, left in got.values())


@pytest.mark.parametrize("seed", range(4))
def test_random_logs(spark, seed):
    """Few keys, many renames and short lives, with clocks that sometimes run back."""
    draw, rows = random.Random(seed), []
    for seq in range(600):
        op = draw.choice(["SET", "SET", "DEL", "EXPIRE", "PERSIST", "RENAME", "RENAME", "renamenx", "RENAMENX"])
        key, other = (f"k{draw.randrange(4 + 6 * seed)}" for _ in range(2))
        rows.append({
            "seq": seq, "ts": START + dt.timedelta(seconds=seq + draw.choice([0, 0, 0, -9]), microseconds=draw.choice([0, 1])), "cmd": op,
            "key": key, "field": draw.choice([other, other, None]) if "NAME" in op.upper() else None,
            "value": draw.choice([f"v{seq}", "", None]) if op == "SET" else None, "ttl_s": draw.choice([None, 3, 30, 300, 0, -5]),
        })
    rows += rows[::50]
    for seconds in (300, 700):
        as_of = START + dt.timedelta(seconds=seconds)
        assert live(spark, rows, as_of) == replay(rows, as_of)


def test_expiry_between_two_commands(spark):
    command = lambda seq, second, cmd, key, **more: {"seq": seq, "ts": START + dt.timedelta(seconds=second), "cmd": cmd, "key": key, **more}
    rows = [
        command(1, 0, "SET", "a", value="x", ttl_s=10),
        command(2, 5, "RENAME", "a", field="b"),
        command(3, 9, "EXPIRE", "b", ttl_s=100),
        command(4, 20, "RENAME", "b", field="c"),
        command(5, 0, "SET", "old", value="y", ttl_s=10),
        command(6, 10, "PERSIST", "old"),
        command(7, 11, "SET", "kept", value="z"),
        command(8, 12, "RENAME", "old", field="kept"),
    ]
    assert live(spark, rows, START + dt.timedelta(seconds=60, microseconds=1)) == {"c": ("x", 48), "kept": ("z", None)}


@pytest.mark.parametrize("filled", [False, True])
def test_long_chain_takes_few_rounds(spark, monkeypatch, filled):
    """A value passes through 1,000 keys, which hold values of their own or not."""
    rounds, cut = [], renames.cut_lineage
    monkeypatch.setattr(renames, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    rows = [(k, "SET", f"k{k}", None, f"v{k}") for k in range(1001 if filled else 1)]
    rows += [(2000 + k, "RENAME", f"k{k}", f"k{k + 1}", None) for k in range(1000)]
    log = spark.createDataFrame(rows, "seq long, cmd string, key string, field string, value string")
    assert [tuple(r) for r in renames.renamed_values(log).collect()] == [("k1000", "v0")]
    assert len(rounds) <= 15
