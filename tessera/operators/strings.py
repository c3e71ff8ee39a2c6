"""Single string values after conditional writes, fractional increments and writes at a byte offset.

As in ``keyed``, a command log becomes the final state of all keys at once.
What a command does depends on what its key holds at that moment. That follows
from one earlier command, or from a length that adds up in the order of the
commands; both are found in range buckets, so that a busy key is split over
many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.batches import in_batches, rows_of
from tessera.operators.keyed import normalized, once
from tessera.operators.ordering import latest_before, range_buckets

#: A number as counters store it: digits with an optional minus sign and fraction.
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
#: Values are put together in pieces of this size, and the commands on a piece in stretches of so many numbers in write order.
PAGE_BYTES, STRETCH = 1 << 16, 100_000


def _commands(log: DataFrame, ops: list[str], usable) -> DataFrame:
    """The commands of ``log`` among ``ops`` that are ``usable`` or a DEL, once each."""
    return once(normalized(log).where(F.col("op").isin(ops) & ((F.col("op") == "DEL") | F.coalesce(usable, F.lit(False)))))


def updated_values(log: DataFrame) -> DataFrame:
    """(key, value, updated, missed) after SET, SETNX, SETXX and DEL, for every key that they name.

    SETXX writes only a key that holds a value and SETNX only one that holds
    none; ``updated`` and ``missed`` count the SETXX that did and did not find
    one. ``value`` is null if the key holds nothing in the end. Writes of null
    are ignored. A SETXX never changes whether there is a value, so the latest
    other command tells that.
    """
    commands = _commands(log, ["SET", "SETNX", "SETXX", "DEL"], F.col("value").isNotNull()).select("seq", "key", "op", "value")
    found = latest_before(commands, ["key"], ["seq"], ["op"], is_event=F.col("op") != "SETXX", name="before")
    present = F.coalesce(F.col("before.op") != "DEL", F.lit(False))
    op = F.col("op")
    effective = op.isin("SET", "DEL") | ((op == "SETNX") & ~present) | ((op == "SETXX") & present)
    return found.groupBy("key").agg(
        F.max_by(F.struct("value"), F.when(effective, F.col("seq")))["value"].alias("value"),
        F.count_if((op == "SETXX") & present).alias("updated"),
        F.count_if((op == "SETXX") & ~present).alias("missed"),
    )


def float_counters(log: DataFrame) -> DataFrame:
    """(key, value, rejected) after SET, DEL and INCRBYFLOAT, for every key with an increment.

    An increment adds to the number stored under its key, zero if there is
    none. If a SET left text that is no ``NUMBER``, increments are ``rejected``
    until the next SET or DEL. ``value`` is null if no number is stored in the
    end. Null and infinite amounts are ignored, and so is a SET of null.
    Increments are first summed between two resets.
    """
    amount = F.col("amount")
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != float("inf"))
    usable = F.when(F.col("op") == "SET", F.col("value").isNotNull()).otherwise(finite)
    commands = _commands(log, ["SET", "DEL", "INCRBYFLOAT"], usable).select("seq", "key", "op", "value", "amount")
    resets = F.col("op") != "INCRBYFLOAT"
    found = latest_before(commands, ["key"], ["seq"], ["seq", "op", "value"], is_event=resets, name="reset")
    spans = found.where(~resets).groupBy("key", F.col("reset.seq").alias("since")).agg(
        F.sum("amount").alias("added"), F.count("*").alias("n"), F.any_value("reset").alias("reset")
    )
    text = lambda reset: (F.col(f"{reset}.op") == "SET") & ~F.col(f"{reset}.value").rlike(NUMBER)
    rejected = F.coalesce(text("reset"), F.lit(False))
    counters = spans.groupBy("key").agg(
        F.max_by(F.struct("since", "added"), F.coalesce("since", F.lit(-(2**63)))).alias("span"),
        F.sum(F.when(rejected, F.col("n")).otherwise(0)).alias("rejected"),
    )
    last = commands.where(resets).groupBy("key").agg(F.max_by(F.struct("seq", "op", "value"), "seq").alias("last"))
    start = F.when(F.col("last.op") == "SET", F.col("last.value").try_cast("double"))
    incremented = F.col("last.seq").eqNullSafe(F.col("span.since"))
    value = F.when(text("last"), None).when(incremented, F.coalesce(start, F.lit(0.0)) + F.col("span.added")).otherwise(start)
    return counters.join(last, "key", "left").select("key", value.alias("value"), "rejected")


def _placed(writes: DataFrame) -> DataFrame:
    """``writes`` (key, seq, op, text, offset) with ``start``, the byte at which each begins.

    An APPEND begins at the length so far. Appends add to that length and
    other writes raise it to where they end, so the length after any stretch
    of commands follows from two numbers: what its appends add, and how far
    its other writes reach, less the appends before them.
    """
    appends, size = F.col("op") == "APPEND", F.octet_length("text")
    rows = range_buckets(writes, ["key"], ["seq"]).withColumn("_grown", F.when(appends, size).otherwise(0).cast("long"))
    here = Window.partitionBy("key", "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_added", F.coalesce(F.sum("_grown").over(here), F.lit(0)))
    rows = rows.withColumn("_reach", F.when(~appends, F.col("offset") + size - F.col("_added")))
    rows = rows.withColumn("_reached", F.max("_reach").over(here))
    buckets = rows.groupBy("key", "_bucket").agg(F.sum("_grown").alias("_all"), F.max("_reach").alias("_most"))
    earlier = Window.partitionBy("key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_all").over(earlier), F.lit(0)))
    first = F.col("_before") + F.greatest(F.lit(0), F.max(F.col("_most") - F.col("_before")).over(earlier))
    length = F.col("_added") + F.greatest("_first", "_reached")
    return rows.join(buckets.select("key", "_bucket", first.alias("_first")), ["key", "_bucket"]).select(
        "key", "seq", "text", F.when(appends, length).otherwise(F.col("offset")).alias("start")
    )


def _overlaid(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lays the writes (key, page, stretch, at, text) of every stretch over each other; returns the bytes written, run by run."""

    def runs() -> Iterator[tuple]:
        for group, writes in groupby(rows_of(batches), key=lambda row: row[:3]):
            data, written = bytearray(), bytearray()
            for *_, at, text in writes:
                for held in (data, written):
                    held.extend(bytes(max(0, at + len(text) - len(held))))
                data[at : at + len(text)], written[at : at + len(text)] = text, b"\1" * len(text)
            found = [match.span() for match in re.finditer(b"\1+", written)] or [(0, 0)]
            yield from ((*group, low, bytes(data[low:high])) for low, high in found)

    kinds = [("key", pa.string()), ("page", pa.int64()), ("stretch", pa.int64()), ("at", pa.int64()), ("text", pa.binary())]
    return in_batches(runs(), pa.schema(kinds))


def _assembled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One value per key from its runs in order, with zero bytes where nothing was written."""

    def values() -> Iterator[tuple]:
        for key, runs in groupby(rows_of(batches), key=lambda row: row[0]):
            value = bytearray()
            for _, page, _, at, text in runs:
                at += page * PAGE_BYTES
                if text:
                    value.extend(bytes(max(0, at + len(text) - len(value))))
                    value[at : at + len(text)] = text
            yield key, bytes(value)

    return in_batches(values(), pa.schema([("key", pa.string()), ("value", pa.binary())]))


def overwritten_values(log: DataFrame) -> DataFrame:
    """(key, value, byte_len) of every key that holds bytes after SET, APPEND, SETRANGE and DEL.

    SETRANGE writes over the stored bytes from ``byte_offset`` on and fills a
    gap before it with zero bytes; an absent key counts as empty. Writes of
    null are ignored, and so is a SETRANGE of nothing or at an offset that is
    null or negative.

    Only writes after a key's last SET or DEL matter. They are cut into pages,
    and those on one page are merged in stretches, so that a value that is
    overwritten all the time is merged by many tasks. Only the finished bytes
    of a key come together in one place.
    """
    reaches = (F.col("value") != "") & (F.col("byte_offset") >= 0)
    usable = F.col("value").isNotNull() & ((F.col("op") != "SETRANGE") | reaches)
    commands = _commands(log, ["SET", "APPEND", "SETRANGE", "DEL"], usable)
    resets = commands.where(F.col("op").isin("SET", "DEL")).groupBy("key").agg(F.max("seq").alias("reset"))
    offset = F.when(F.col("op") == "SETRANGE", F.col("byte_offset")).otherwise(0).cast("long")
    writes = (
        commands.join(resets, "key", "left")
        .where((F.col("op") != "DEL") & (F.col("reset").isNull() | (F.col("seq") >= F.col("reset"))))
        .select("key", "seq", "op", F.encode("value", "UTF-8").alias("text"), offset.alias("offset"))
    )
    end = F.col("start") + F.octet_length("text")
    page_of = lambda byte: F.call_function("div", byte, F.lit(PAGE_BYTES))
    pages = F.sequence(page_of(F.col("start")), page_of(F.greatest("start", end - 1)))
    low = F.greatest(F.col("start"), F.col("page") * PAGE_BYTES)
    high = F.least(end, (F.col("page") + 1) * PAGE_BYTES)
    pieces = _placed(writes).withColumn("page", F.explode(pages)).select(
        "key", "page", F.floor(F.col("seq") / STRETCH).alias("stretch"), "seq", (low - F.col("page") * PAGE_BYTES).alias("at"),
        F.substring("text", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")).alias("text"),
    )
    columns = "key string, page long, stretch long, at long, text binary"
    merged = pieces.repartition("key", "page", "stretch").sortWithinPartitions("key", "page", "stretch", "seq").drop("seq").mapInArrow(_overlaid, columns)
    values = merged.repartition("key").sortWithinPartitions("key", "page", "stretch").mapInArrow(_assembled, "key string, value binary")
    return values.withColumn("byte_len", F.octet_length("value").cast("long"))
