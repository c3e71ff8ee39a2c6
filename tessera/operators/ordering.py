"""Positions and predecessors within ordered groups, safe for huge groups.

A plain ``Window.partitionBy(group)`` sends a whole group to one task, which
fails when one key holds a large share of the rows. These helpers instead
range-partition on ``(group, order)`` so a big group is split over many
buckets. Each bucket is numbered locally and shifted by the sizes of the
earlier buckets of the same group, taken from a small table of per-bucket
counts (at most one row per bucket and group).

The range buckets are materialised once in the shared checkpoint folder so
the count and the numbering see the same bucket boundaries, even if a stage
is recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_BUCKET = "_bucket"


def range_buckets(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], buckets: int | None = None) -> DataFrame:
    """``df`` with ``_bucket``: ordered range buckets over ``(group, order)``, fixed once.

    Without an explicit ``buckets`` the range exchange uses the session's
    shuffle partitions and adaptive execution may merge neighbouring small
    ones; merged buckets are still contiguous, ordered ranges.
    """
    ranged = df.repartitionByRange(buckets, *group_cols, *order_cols) if buckets else df.repartitionByRange(*group_cols, *order_cols)
    return cut_lineage(ranged.withColumn(_BUCKET, F.spark_partition_id()))


def positions_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    name: str = "pos",
    buckets: int | None = None,
    base: int = 0,
) -> DataFrame:
    """Adds ``name``: position of each row within its group under ``order_cols``.

    ``order_cols`` must order the rows of a group totally (break ties with a
    unique column). Positions start at ``base`` and have no gaps. With no
    group columns the numbering runs over the whole table.
    """
    bucketed = range_buckets(df, group_cols, order_cols, buckets)
    part = [*group_cols, _BUCKET]
    counts = bucketed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*part).orderBy(*order_cols)
    numbered = bucketed.withColumn("_local", F.row_number().over(local))
    out = numbered.join(offsets, part).withColumn(
        name, (F.col("_offset") + F.col("_local") - 1 + base).cast("bigint")
    )
    return out.drop("_offset", "_local", _BUCKET)


def latest_events(bucketed: DataFrame, group_cols: list[str], order_cols: list[Column | str], events: dict[str, tuple[Column, list[str]]]) -> DataFrame:
    """For rows in ``range_buckets``: the latest earlier event row of the group, for several kinds of events at once.

    ``events`` maps the name of an added struct to the condition that makes a
    row an event and to the columns to carry. The struct is null when the
    group has no earlier event of that kind. Within a bucket a running "last
    non-null" window finds it; for the first rows of a bucket the answer comes
    from a small per-bucket table of last events, so no task ever holds a
    whole group.
    """
    part = [*group_cols, _BUCKET]
    flagged = bucketed.withColumns({f"_is_{name}": condition for name, (condition, _) in events.items()})
    event = {name: F.when(F.col(f"_is_{name}"), F.struct(*carry)) for name, (_, carry) in events.items()}
    earlier_here = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = flagged.withColumns({f"_here_{name}": F.last(e, ignorenulls=True).over(earlier_here) for name, e in event.items()})
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])
    per_bucket = flagged.groupBy(*part).agg(*[F.max_by(e, F.when(F.col(f"_is_{name}"), order)).alias(f"_last_{name}") for name, e in event.items()])
    earlier_buckets = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    edge = per_bucket.select(*part, *[F.last(f"_last_{name}", ignorenulls=True).over(earlier_buckets).alias(f"_edge_{name}") for name in events])
    out = within.join(edge, part, "left").withColumns({name: F.coalesce(f"_here_{name}", f"_edge_{name}") for name in events})
    return out.drop(*[f"_{kind}_{name}" for kind in ("is", "here", "edge") for name in events])


def latest_before(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    carry: list[str],
    is_event: Column | None = None,
    name: str = "before",
    buckets: int | None = None,
) -> DataFrame:
    """Adds struct ``name``: the ``carry`` columns of the latest earlier event row of the group.

    Rows are ordered by ``order_cols``; an event row is one where ``is_event``
    holds (every row by default). Null when the group has no earlier event.
    """
    bucketed = range_buckets(df, group_cols, order_cols, buckets)
    condition = F.lit(True) if is_event is None else is_event
    return latest_events(bucketed, group_cols, order_cols, {name: (condition, carry)}).drop(_BUCKET)


def run_starts(
    df: DataFrame, group_cols: list[str], order_cols: list[str], begins: Callable[[Column], Column], name: str = "run", buckets: int | None = None
) -> DataFrame:
    """Splits every ordered group into runs and adds struct ``name``: the ``order_cols`` of the first row of the run.

    ``begins`` gets the previous row of the group as a struct (null for the
    first row) and tells whether a row begins a run. ``order_cols`` must order
    the rows of a group totally. A group's runs may span any number of tasks.
    """
    carry = [c for c in df.columns if c not in group_cols]
    # A struct is never null: null groups are joined like others, and both passes below read the same rows and share their shuffle.
    grouped = df.select(F.struct(*group_cols).alias("_group"), *carry)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = range_buckets(grouped, ["_group"], order_cols, buckets).repartition(tasks, "_group", _BUCKET)
    after = latest_events(bucketed, ["_group"], order_cols, {"_previous": (F.lit(True), carry)})
    marked = after.withColumn("_begins", F.col("_previous").isNull() | begins(F.col("_previous"))).drop("_previous")
    found = latest_events(marked, ["_group"], order_cols, {"_start": (F.col("_begins"), order_cols)})
    return found.select("_group.*", *carry, F.when(F.col("_begins"), F.struct(*order_cols)).otherwise(F.col("_start")).alias(name))


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], sums: dict[str, Column], buckets: int | None = None) -> DataFrame:
    """Adds, per name in ``sums``, the sum of that column over all earlier rows of the group, 0 for the first."""
    part = [*group_cols, _BUCKET]
    rows = range_buckets(df.withColumns({f"_each_{name}": column.cast("long") for name, column in sums.items()}), group_cols, order_cols, buckets)
    here = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*part).agg(*[F.sum(f"_each_{name}").alias(f"_all_{name}") for name in sums])
    before = totals.select(*part, *[F.sum(f"_all_{name}").over(earlier).alias(f"_before_{name}") for name in sums])
    zero = F.lit(0).cast("long")
    within = rows.withColumns({f"_here_{name}": F.coalesce(F.sum(f"_each_{name}").over(here), zero) for name in sums}).join(before, part)
    out = within.withColumns({name: F.col(f"_here_{name}") + F.coalesce(f"_before_{name}", zero) for name in sums})
    return out.drop(_BUCKET, *[f"_{kind}_{name}" for kind in ("each", "here", "before") for name in sums])


def previous_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    carry: list[str],
    prefix: str = "prev_",
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: that column of the previous row in the group."""
    out = latest_before(df, group_cols, order_cols, carry, name="_prev", buckets=buckets)
    for c in carry:
        out = out.withColumn(prefix + c, F.col("_prev")[c])
    return out.drop("_prev")


def global_row_numbers(df: DataFrame, order_cols: list[Column | str], name: str = "row_no", buckets: int | None = None) -> DataFrame:
    """1-based, gapless row numbers over the whole table in ``order_cols`` order."""
    return positions_within(df, [], order_cols, name=name, buckets=buckets, base=1)
