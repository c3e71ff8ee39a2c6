"""Edited lists against a replay. All commands are made up."""

from __future__ import annotations

import random

import pytest

from tessera.operators import keyed

SCHEMA = "seq long, cmd string, key string, field string, value string, amount double"


@pytest.mark.parametrize("edits", [["LSET"], ["LREM"], ["LSET", "LREM"]])
def test_random_edits(spark, edits):
    """One list holds half of all commands; indexes and counts reach beyond the ends."""
    draw, rows, lists = random.Random(len(edits[0] + edits[-1]) + ord(edits[0][1])), [], {}
    for seq in range(1200):
        op = draw.choice(["LPUSH", "RPUSH", "rpush", *edits, *edits])
        key = draw.choice(["busy", f"q{draw.randrange(12)}"])
        value = draw.choice(["a", "b", "c", "é", "", None])
        amount = draw.choice([None, 0.0, 1.0, 2.0, -1.0, -2.0, 7.0, -30.0, 25.0]) if op in edits else None
        rows.append((seq, op, key, None, value, amount))
        lists[key] = keyed._apply_list_command(lists.get(key, []), op.upper(), value, amount)
    got = keyed.edited_lists(spark.createDataFrame(rows + rows[::60], SCHEMA).repartition(4)).collect()
    assert {(r.key, r.pos): r.value for r in got} == {(k, i): v for k, items in lists.items() for i, v in enumerate(items)}
    assert len(got) == sum(map(len, lists.values()))
