"""Rows in and out of Arrow batches, for functions that go through a sorted partition once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one after the other."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterable[tuple], schema: pa.Schema, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows``, whose last column holds bytes or text, of about ``limit`` bytes each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 100
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
