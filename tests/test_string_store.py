"""String values after conditional, fractional and partial writes, against a replay and DuckDB. All logs are made up."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from tessera.operators import strings
from tessera.plans import string_store

from conftest import duck_over
from helpers import assert_same

SCHEMA = "seq long, cmd string, key string, value string, amount double, byte_offset long"


def log_of(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def replay_bytes(rows: list[dict]) -> dict[str, bytes]:
    held: dict[str, bytes] = {}
    for r in sorted({r["seq"]: r for r in rows}.values(), key=lambda r: r["seq"]):
        op, key, at = r["cmd"].upper(), r["key"], r["byte_offset"]
        if op == "DEL":
            held.pop(key, None)
        if r["value"] is None or op not in ("SET", "APPEND", "SETRANGE"):
            continue
        new, old = r["value"].encode(), held.get(key, b"")
        if op == "SET":
            held[key] = new
        elif op == "APPEND":
            held[key] = old + new
        elif new and at is not None and at >= 0:
            held[key] = old[:at].ljust(at, b"\0") + new + old[at + len(new) :]
    return held


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_bytes_of_the_store(spark, folder):
    want = replay_bytes(pq.read_table(f"{folder}/string_commands.parquet").to_pylist())
    assert {r.key: (bytes(r.value), r.byte_len) for r in string_store.string_overwrite(spark, folder).collect()} == {k: (v, len(v)) for k, v in want.items()}


@pytest.mark.parametrize("page", [7, strings.PAGE_BYTES])
def test_random_writes(spark, monkeypatch, page):
    """One busy key, values longer than a page, and gaps."""
    monkeypatch.setattr(strings, "PAGE_BYTES", page)
    monkeypatch.setattr(strings, "STRETCH", 50)
    draw, rows = random.Random(page), []
    for seq in range(1500):
        op = draw.choice(["append", "APPEND", "SETRANGE", "SETRANGE", "SETRANGE"] + ["SET", "DEL"] * (seq % 40 == 0))
        key = draw.choice(["busy", "busy", f"k{draw.randrange(40)}"])
        value = draw.choice(["", "é", "abc", "0123456789" * 3, None]) if op != "DEL" else None
        rows.append({"seq": seq, "cmd": op, "key": key, "value": value, "amount": None, "byte_offset": draw.choice([None, -1, 0, 3, 50, 200])})
    rows += rows[::70]
    found = strings.overwritten_values(log_of(spark, [tuple(r.values()) for r in rows]))
    assert {r.key: bytes(r.value) for r in found.collect()} == replay_bytes(rows)


def test_written_by_hand(spark):
    rows = [
        (1, "SET", "a", "hello", None, None), (2, "SETRANGE", "a", "J", None, 0), (3, "APPEND", "a", "!", None, None), (4, "SETRANGE", "a", "x", None, 8),
        (5, "SETRANGE", "b", "", None, 5), (6, "APPEND", "c", "", None, None), (7, "SET", "d", "é", None, None), (8, "SETRANGE", "d", "x", None, 1),
    ]
    assert {r.key: bytes(r.value) for r in strings.overwritten_values(log_of(spark, rows)).collect()} == {"a": b"Jello!\0\0x", "c": b"", "d": b"\xc3x"}


def test_sql(spark, folder):
    duck = duck_over(folder, ["string_commands"])
    assert_same(string_store.float_counter_values(spark, folder), duck, string_store.FLOAT_COUNTER_VALUES_SQL)
    assert_same(string_store.update_if_present(spark, folder), duck, string_store.UPDATE_IF_PRESENT_SQL)


def test_counters(spark):
    inf = float("inf")
    steps = {
        "new": [("INCRBYFLOAT", None, 1.5), ("incrbyfloat", None, -0.25)],
        "text": [("INCRBYFLOAT", None, 1.0), ("SET", "n/a", None), ("INCRBYFLOAT", None, 1.0), ("INCRBYFLOAT", None, 1.0)],
        "again": [("SET", "1e3", None), ("INCRBYFLOAT", None, 1.0), ("DEL", None, None), ("INCRBYFLOAT", None, 2.0)],
        "set": [("INCRBYFLOAT", None, 1.0), ("SET", "-2.5", None), ("SET", None, None)],
        "gone": [("INCRBYFLOAT", None, 1.0), ("DEL", None, None)],
        "ignored": [("SET", "1", None), ("INCRBYFLOAT", None, inf), ("INCRBYFLOAT", None, None), ("INCRBYFLOAT", None, float("nan"))],
        "newline": [("SET", "1\n", None), ("INCRBYFLOAT", None, 1.0)],
    }
    rows = [(100 * i + j, op, key, value, amount, None) for i, (key, log) in enumerate(steps.items()) for j, (op, value, amount) in enumerate(log)]
    got = {r.key: (r.value, r.rejected) for r in strings.float_counters(log_of(spark, rows)).collect()}
    assert got == {"new": (1.25, 0), "text": (None, 2), "again": (2.0, 1), "set": (-2.5, 0), "gone": (None, 0), "newline": (None, 1)}
    assert re.fullmatch(strings.NUMBER.replace(r"\z", r"\Z"), "-1.5")


def test_updates(spark):
    steps = {
        "absent": [("SETXX", "a"), ("setxx", "b")],
        "present": [("SET", ""), ("SETXX", "b"), ("SETXX", "b"), ("SETNX", "c"), ("SETXX", None)],
        "between": [("SETNX", "a"), ("SETXX", "b"), ("DEL", None), ("SETXX", "c")],
        "back": [("DEL", None), ("SETXX", "c"), ("SETNX", "d")],
        "ignored": [("SET", None)],
    }
    rows = [(100 * i + j, op, key, value, None, None) for i, (key, log) in enumerate(steps.items()) for j, (op, value) in enumerate(log)]
    got = {r.key: (r.value, r.updated, r.missed) for r in strings.updated_values(log_of(spark, rows)).collect()}
    assert got == {"absent": (None, 0, 2), "present": ("b", 2, 0), "between": (None, 1, 1), "back": ("d", 0, 1)}
