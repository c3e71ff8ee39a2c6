"""Wide-column data as Spark DataFrames.

A cell table has one row per stored cell version:
``(row_key, family, qualifier, value, version)``. The current value of a cell
is its newest version; among equal versions the greatest value in unsigned
byte order wins, so the answer never depends on file or partition order.

Resolution is one aggregation keyed by the cell coordinates, with a
map-side partial step, so repeated versions collapse before the shuffle and a
hot sensor spreads over many cell keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.binary import (
    double_from_bytes,
    double_to_bytes,
    int_from_bytes,
    long_from_bytes,
    text_to_bytes,
)
from tessera.sinks.batches import BatchStore

CELL_KEY = ["row_key", "family", "qualifier"]


def current_cells(cells: DataFrame, coords: list[str] | None = None) -> DataFrame:
    """Newest version of every cell: one row per ``coords`` (default row key, family, qualifier)."""
    coords = coords or CELL_KEY
    newest = cells.groupBy(*coords).agg(F.max(F.struct("version", "value")).alias("_cur"))
    return newest.select(*coords, F.col("_cur.value").alias("value"), F.col("_cur.version").alias("version"))


def changed_cells(cells: DataFrame, since: int, until: int) -> DataFrame:
    """Cells whose value at version ``until`` is not the one at ``since``, with ``old_value`` (null if absent then), ``value`` and ``version``.

    Both states come from one aggregation. A cell that was written again with
    the same bytes has not changed.
    """
    state = F.struct("version", "value")
    both = cells.where(F.col("version") <= until).groupBy(*CELL_KEY).agg(
        F.max(F.when(F.col("version") <= since, state)).alias("_old"), F.max(state).alias("_new")
    )
    changed = both.where(~F.col("_old.value").eqNullSafe(F.col("_new.value")))
    return changed.select(*CELL_KEY, F.col("_old.value").alias("old_value"), "_new.value", "_new.version")


def key_range(cells: DataFrame, start: str | None, stop: str | None, key: str = "row_key") -> DataFrame:
    """Rows with ``start <= key < stop`` in UTF-8 byte order; ``None`` leaves a side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(key) >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col(key) < F.lit(stop))
    return cells.where(cond)


_DECODERS = {
    "double": double_from_bytes,
    "string": lambda v: F.make_valid_utf8(v.cast("string")),
    "int": int_from_bytes,
    "long": lambda v: F.when(F.octet_length(v) == 8, long_from_bytes(v)),
    "binary": lambda v: v,
    "text": lambda v: v,
}

_ENCODERS = {
    "double": double_to_bytes,
    "string": text_to_bytes,
    "binary": lambda v: v,
}


@dataclass(frozen=True)
class TableMapping:
    """Where each named column of a wide table lives in the cell store.

    ``columns`` maps a column name to ``(family, qualifier, type)`` with type
    one of double, string, int, long or binary for byte cells, or text for
    cells already held as text.
    """

    key: str
    columns: dict[str, tuple[str, str, str]] = field(default_factory=dict)

    def families(self) -> list[str]:
        return sorted({fam for fam, _, _ in self.columns.values()})

    def coordinates(self) -> list[tuple[str, str]]:
        return [(fam, qual) for fam, qual, _ in self.columns.values()]


def cells_to_rows(cells: DataFrame, mapping: TableMapping, resolve: bool = True) -> DataFrame:
    """One typed row per row key, a missing cell giving null.

    Every row key appears, also one without a mapped cell or whose decoded
    values are all null.
    """
    current = current_cells(cells) if resolve else cells
    types = sorted({typ for _, _, typ in mapping.columns.values()})
    decoded = current.select(
        "row_key", "family", "qualifier", *[_DECODERS[t](F.col("value")).alias(f"_v_{t}") for t in types]
    )
    aggs = []
    for name, (fam, qual, typ) in mapping.columns.items():
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max(F.when(hit, F.col(f"_v_{typ}"))).alias(name))
    return decoded.groupBy(F.col("row_key").alias(mapping.key)).agg(*aggs)


def rows_to_cells(
    rows: DataFrame,
    key_col: str,
    family: str,
    columns: dict[str, str] | list[str] | None = None,
    as_text: bool = True,
) -> DataFrame:
    """Cells of one family from a wide table: the key column becomes the row key.

    ``columns`` maps source column to qualifier (a list keeps the names).
    Values are cast to text when ``as_text``; a null value leaves no cell, so
    a row whose values are all null leaves nothing. Null keys are rejected
    by dropping the row.
    """
    if columns is None:
        columns = [c for c in rows.columns if c != key_col]
    if isinstance(columns, list):
        columns = {c: c for c in columns}
    pairs = [
        F.struct(F.lit(qual).alias("qualifier"), (F.col(src).cast("string") if as_text else F.col(src)).alias("value"))
        for src, qual in columns.items()
    ]
    exploded = rows.where(F.col(key_col).isNotNull()).select(
        F.col(key_col).cast("string").alias("row_key"), F.inline(F.array(*pairs))
    )
    return exploded.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )


def encode_cells(rows: DataFrame, key_col: str, mapping: dict[str, tuple[str, str, str]]) -> DataFrame:
    """Binary cells ``(row_key, family, qualifier, value)`` from typed columns.

    ``mapping`` is column → (family, qualifier, type); values are encoded as
    UTF-8 text or 8-byte big-endian doubles. Null values write no cell.
    """
    pairs = [
        F.struct(
            F.lit(fam).alias("family"),
            F.lit(qual).alias("qualifier"),
            F.when(F.col(src).isNotNull(), _ENCODERS[typ](F.col(src))).alias("value"),
        )
        for src, (fam, qual, typ) in mapping.items()
    ]
    exploded = rows.where(F.col(key_col).isNotNull()).select(
        F.col(key_col).cast("string").alias("row_key"), F.inline(F.array(*pairs))
    )
    return exploded.where(F.col("value").isNotNull())


class CellStore:
    """An append-only cell table in Parquet, resolved on read.

    Each write lands in its own batch and replaces only that batch, so
    replaying it after a failure never doubles cells. Reading resolves the
    newest version per cell, so the order and split of writes do not matter
    and untouched cells survive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.batches = BatchStore(spark, path)

    def append(self, cells: DataFrame, batch_id: int, version: Column | int | None = None) -> None:
        out = cells
        if "version" not in out.columns:
            out = out.withColumn("version", F.lit(version if version is not None else 0).cast("bigint"))
        self.batches.write(out.select("row_key", "family", "qualifier", "value", F.col("version").cast("bigint")), batch_id)

    def compact(self, through: int) -> None:
        """Folds all batches up to ``through`` into their newest versions, which is all that is read of them from then on."""
        self.batches.compact(current_cells, through)

    def raw(self) -> DataFrame:
        return self.batches.rows()

    def current(self, families: list[str] | None = None) -> DataFrame:
        raw = self.raw()
        if families:
            raw = raw.where(F.col("family").isin(families))
        return current_cells(raw)


def day_key(row_key: Column | str = "row_key") -> Column:
    """Row key up to its first space: the sensor-and-day part of a reading key."""
    k = F.col(row_key) if isinstance(row_key, str) else row_key
    return F.substring_index(k, " ", 1)
