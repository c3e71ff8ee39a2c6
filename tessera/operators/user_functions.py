"""Applying caller-supplied Python functions to rows, in Arrow batches.

Column expressions are always preferred; these are for code Spark cannot see
into. Rows travel to Python in Arrow record batches through ``mapInArrow``,
keep their exact types (a null integer stays ``None``, not a float), and the
function receives each row as a ``Row`` so it can read fields by position or
by name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def _rows(batch: pa.RecordBatch) -> Iterator[Row]:
    for record in batch.to_pylist():
        yield Row(**record)


def _batch(records: list[tuple], names: list[str], arrow_schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*records)) if records else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(col), type=arrow_schema.field(i).type) for i, col in enumerate(columns)], schema=arrow_schema
    )


def map_rows(df: DataFrame, fn: Callable[[Row], tuple], schema: StructType | str) -> DataFrame:
    """One output row per input row: ``fn(row)`` returns a tuple matching ``schema``."""
    out_schema = _schema(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([tuple(fn(r)) for r in _rows(batch)], names, arrow_schema)

    return df.mapInArrow(apply, out_schema)


def flat_map_rows(df: DataFrame, fn: Callable[[Row], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Zero or more output rows per input row: ``fn(row)`` yields tuples matching ``schema``."""
    out_schema = _schema(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.fieldNames()

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([tuple(t) for r in _rows(batch) for t in fn(r)], names, arrow_schema)

    return df.mapInArrow(apply, out_schema)
