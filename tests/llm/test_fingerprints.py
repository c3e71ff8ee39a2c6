"""Near duplicates by fingerprint against a plain version that compares all pairs. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tessera.llm import fingerprints


def plain_fingerprint(text: str | None, size: int) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(lower[i : i + size]), 42) for i in range(max(1, len(lower) - size + 1))] if lower else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int]) -> list[int]:
    """For every fingerprint, the smallest place that it reaches over steps of at most four bits."""
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_documents(spark):
    draw = random.Random(1)
    words = [f"W{i}é" for i in range(300)]
    base = [draw.choice(words) for _ in range(400)]
    texts = [None, "", " \n ", "one", "ONE", "one two three four", "one\ttwo  three\nFour", "a " * 5000, "x" * 200_000]
    for _ in range(30):
        changed = list(base)
        for _ in range(draw.choice([1, 3, 10])):
            changed[draw.randrange(400)] = draw.choice(words)
        texts.append(" ".join(changed))
    texts += texts[-3:]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[-1], 1), (3, "one", 1)]
    found = fingerprints.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").repartition(3), size=4)
    values = [plain_fingerprint(t, 4) for t in texts]
    got = sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0] is None, r[0]))
    assert got.pop() == (None, int(np.uint64(values[-1]).astype(np.int64)), None)
    assert got.pop(3) == got[3]
    assert [(f % 2**64, c) for _, f, c in got] == list(zip(values, plain_groups(values)))


def chained_values() -> list[int]:
    """Distinct fingerprints in chains that differ in up to six bits."""
    draw, values = random.Random(7), [0, 2**64 - 1]
    for _ in range(60):
        start = draw.choice(values) if draw.random() < 0.8 else draw.getrandbits(64)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            start ^= 1 << bit
        values.append(start)
    return sorted(set(values))


@pytest.mark.parametrize("at_once", [500, fingerprints.VARIANTS_AT_ONCE])
def test_links_within_four_bits(monkeypatch, at_once):
    """Links are the same in any number of parts and turns."""
    monkeypatch.setattr(fingerprints, "VARIANTS_AT_ONCE", at_once)
    values = chained_values()
    for sets in (1, 3):
        array, pairs = np.array(values, np.uint64), set()
        for part in range(2**sets):
            near = np.flatnonzero(np.isin(fingerprints._parity(array, sets) ^ part, fingerprints._parity(fingerprints.CHANGES, sets)))
            a, b = fingerprints._meetings(array[near], part, sets)
            assert (np.bitwise_count(array[near][a] ^ array[near][b]) <= 4).all()
            pairs |= set(zip(near[a].tolist(), near[b].tolist()))
        a, b = np.array(sorted(pairs)).T
        assert fingerprints._lowest_linked(a, b, len(values)).tolist() == plain_groups(values)


def test_links_in_groups_of_parts(spark, monkeypatch):
    """Parts are compared in groups, some of which hold parts that no fingerprint reaches."""
    monkeypatch.setattr(fingerprints, "VARIANTS_AT_ONCE", 1 << 10)
    monkeypatch.setattr(fingerprints, "GROUP_SETS", 2)
    values = chained_values()
    assert fingerprints._dealt(len(values)) == (8, 2)
    place = {int(np.uint64(v).astype(np.int64)): i for i, v in enumerate(values)}
    linked = fingerprints.links(spark.createDataFrame([(v,) for v in place], "fingerprint long")).collect()
    a, b = np.array([(place[r.a], place[r.b]) for r in linked]).T
    assert fingerprints._lowest_linked(a, b, len(values)).tolist() == plain_groups(values)


def test_copies_do_not_grow_with_the_table():
    """A fingerprint goes to as many groups in a table thirty times as large, and no group gets too many."""
    copies = {}
    for count in (50_000, 250_000, 1_500_000, 20_000_000):
        sets, first = fingerprints._dealt(count)
        copies[count] = len(np.unique(fingerprints._ways(sets) % (1 << first)))
        assert count * copies[count] / 2**first <= fingerprints.FINGERPRINTS_AT_ONCE and count * len(fingerprints.CHANGES) / 2**sets <= fingerprints.VARIANTS_AT_ONCE / 2
    assert copies[50_000] == copies[250_000] == copies[1_500_000] == 22


def test_no_documents(spark):
    assert fingerprints.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
