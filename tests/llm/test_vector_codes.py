"""Vector codes against a plain version that compares every vector with every entry. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code_of string"


def plain(rows, parts, entries, rounds):
    """(codes, error) per row and the codebooks, for ``rows`` (id, vector) sorted by id."""
    vectors = np.array([[math.floor(4096 * x) for x in v] for _, v in rows])
    cut = np.split(vectors, parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    for turn in range(rounds + 1):
        distances = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(cut, books)]
        chosen = [d.argmin(axis=1) for d in distances]
        if turn < rounds:
            for part, book, choice in zip(cut, books, chosen):
                for entry in set(choice):
                    book[entry] = part[choice == entry].sum(axis=0) // (choice == entry).sum()
    return list(zip(map(bytes, np.array(chosen, np.uint8).T), sum(d.min(axis=1) for d in distances))), np.array(books)


@pytest.mark.parametrize("entries", [1, 5, 16, 60])
def test_tree_finds_the_first_nearest_point(entries):
    random = np.random.default_rng(entries)
    points = random.integers(-4, 4, (entries, 3))
    queries = random.integers(-6, 6, (2000, 3))
    distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    found, squared = vector_codes.EntryTree(points).nearest(queries)
    assert (found == distances.argmin(axis=1)).all() and (squared == distances.min(axis=1)).all()


def test_tree_rules_out_subtrees(monkeypatch):
    """Far clusters of points are not measured one by one."""
    random = np.random.default_rng(1)
    points = (random.integers(0, 4, (64, 2)) + np.repeat([[0, 0], [9000, 0], [0, 9000], [9000, 9000]], 16, axis=0)).astype(np.int64)
    tree, measured, squared = vector_codes.EntryTree(points), [], vector_codes._squared
    monkeypatch.setattr(vector_codes, "_squared", lambda a, b: measured.append(len(a)) or squared(a, b))
    tree.nearest(points)
    assert sum(measured) < len(points) * len(points) / 2


def test_codes(spark):
    random = np.random.default_rng(3)
    vectors = [(i, random.normal(size=8).tolist()) for i in range(300)] + [(300, [1.0] * 8), (301, [1.0] * 8), (302, [0.0] * 8)]
    odd = [
        (400, None), (401, []), (402, [1.0] * 7), (403, [1.0] * 16), (404, [math.nan] * 8), (405, [math.inf] * 8),
        (406, [None] * 8), (407, [1e30] * 8),
    ]
    rows = spark.createDataFrame([(*r, r[0] % 3 or None, "x") for r in vectors + odd], SCHEMA).repartition(5)
    codes, books = vector_codes.compress(rows, parts=4, entries=16, rounds=3)
    want, want_books = plain([(i, np.float32(v).tolist()) for i, v in vectors], 4, 16, 3)
    got = {r.vec_id: (bytes(r.codes), r.error) for r in codes.select("vec_id", "code.*").collect()}
    assert (books == want_books).all() and got == {i: w for (i, _), w in zip(vectors, want)}
    assert codes.columns == ["vec_id", "label", "code_of", "code"]
    far = codes.join(rows, "vec_id").select("embedding", "code.error", vector_codes.decoded(F.col("code.codes"), books).alias("near")).collect()
    for r in far:
        assert math.dist(r.embedding, r.near) <= math.sqrt(r.error) / 4096 + 8 / 4096


def test_few_repeated_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0], 1, ""), (1, [0.5, 1.0], 1, ""), (None, [9.0, 1.0], None, None)], SCHEMA)
    codes, books = vector_codes.compress(rows, parts=2)
    assert books.shape == (2, 2, 1) and codes.count() == 3
    codes, books = vector_codes.compress(rows.where("label = 7"), parts=2)
    assert codes.count() == 0 and not books.size
