"""Key-value store semantics over a whole command log at once.

A command log has one row per command: ``seq`` (write order), ``ts``,
``cmd``, ``key``, ``field``, ``value``, ``amount`` and ``ttl_s``. Command names
match case-insensitively and rows sharing a ``seq`` are copies of one
command. Every operator here turns the log into the store's final state for
all keys in one distributed job, instead of replaying commands one key at a
time from a client.

"Last write wins" states are a keyed ``max_by`` over ``seq`` with map-side
partial aggregation, so a hot key is reduced before any shuffle. Operators
that need the state at an earlier point (insert-if-absent, renames) use the
skew-safe ``latest_before`` helper, and positional results (lists, ranks)
use ``positions_within``; neither ever sends a whole key to one task. The
one exception is a list with both positional edits and removals, which is
replayed in order (see ``edited_lists``).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.batches import in_batches, rows_of
from tessera.functions.text import glob_to_regex, parse_decimal
from tessera.operators.ordering import latest_before, positions_within, running_sums
from tessera.session import cut_lineage

STRING_COMMANDS = ["SET", "SETNX", "DEL", "APPEND", "INCRBY", "EXPIRE", "PERSIST", "RENAME"]


def normalized(log: DataFrame) -> DataFrame:
    """The log with an upper-case ``op`` column."""
    return log.withColumn("op", F.upper(F.col("cmd")))


def once(log: DataFrame) -> DataFrame:
    """One row per command: copies sharing a ``seq`` collapse (map-side first)."""
    return log.dropDuplicates(["seq"])


def _ops(log: DataFrame, ops: list[str]) -> DataFrame:
    return normalized(log).where(F.col("op").isin(ops))


# ---------------------------------------------------------------- strings


def string_writes(log: DataFrame) -> DataFrame:
    """SET with a non-null value and DEL: the commands that decide a string's value."""
    cmds = _ops(log, ["SET", "DEL"])
    return cmds.where((F.col("op") == "DEL") | F.col("value").isNotNull())


def latest_values(log: DataFrame) -> DataFrame:
    """``(key, value)`` of every key whose last SET-or-DEL is a SET."""
    last = string_writes(log).groupBy("key").agg(F.max_by(F.struct("op", "value"), "seq").alias("w"))
    return last.where(F.col("w.op") == "SET").select("key", F.col("w.value").alias("value"))


def previous_values(log: DataFrame) -> DataFrame:
    """For each SET with a value: the value it replaced (null after a DEL or when none)."""
    writes = once(string_writes(log)).select("seq", "key", "op", "value")
    with_prev = latest_before(writes, ["key"], ["seq"], ["op", "value"], name="p")
    return with_prev.where(F.col("op") == "SET").select(
        "seq", "key", "value", F.when(F.col("p.op") == "SET", F.col("p.value")).alias("previous")
    )


def conditional_values(log: DataFrame) -> DataFrame:
    """Values when SETNX only takes effect on absent keys, with the count of ignored SETNX per key.

    A key is present after any SET or SETNX and absent after a DEL, so a SETNX
    takes effect exactly when the command before it on that key is a DEL or
    there is none: one "previous command" lookup per row, no replay.
    """
    cmds = _ops(log, ["SET", "SETNX", "DEL"]).where((F.col("op") == "DEL") | F.col("value").isNotNull())
    cmds = once(cmds).select("seq", "key", "op", "value")
    with_prev = latest_before(cmds, ["key"], ["seq"], ["op"], name="p")
    effective = (F.col("op") == "SET") | (
        (F.col("op") == "SETNX") & (F.col("p").isNull() | (F.col("p.op") == "DEL"))
    )
    per_key = with_prev.groupBy("key").agg(
        F.max_by("op", "seq").alias("last_op"),
        F.max_by("value", F.when(effective, F.col("seq"))).alias("value"),
        F.count_if((F.col("op") == "SETNX") & ~effective).alias("ignored_setnx"),
    )
    return per_key.where(F.col("last_op") != "DEL").select("key", "value", "ignored_setnx")


def counter_totals(log: DataFrame) -> DataFrame:
    """Sums of INCRBY per key and HINCRBY per (key, field), starting at zero, as 64-bit integers."""
    cmds = _ops(log, ["INCRBY", "HINCRBY"]).where(F.col("amount").isNotNull())
    cmds = cmds.where((F.col("op") == "INCRBY") | F.col("field").isNotNull())
    field = F.when(F.col("op") == "HINCRBY", F.col("field"))
    per_command = cmds.groupBy("seq", "key", field.alias("field")).agg(F.first("amount").alias("amount"))
    return per_command.groupBy("key", "field").agg(
        F.sum("amount").try_cast("bigint").alias("total")
    )


def appended_text(log: DataFrame) -> DataFrame:
    """APPEND values joined per key in ``seq`` order; null values add nothing."""
    appends = once(_ops(log, ["APPEND"]))
    per_key = appends.groupBy("key").agg(
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("seq", "value")))).alias("parts"),
    )
    return per_key.select("key", F.array_join(F.transform("parts", lambda p: p["value"]), "").alias("text"))


def retention_as_of(log: DataFrame, as_of: str) -> DataFrame:
    """Keys alive at ``as_of`` under expiry settings, with expiry time and whole seconds left.

    Only commands at or before ``as_of`` count. EXPIRE or SET with a TTL sets
    the expiry from the command's time; SET without TTL and PERSIST clear it;
    the last setting in ``seq`` order wins. Nothing reads the wall clock. A key
    that is alive until a time that no timestamp can hold is an error.
    """
    instant = F.lit(as_of).cast("timestamp_ntz")
    seen = normalized(log).where(F.col("ts").cast("timestamp_ntz") <= instant)
    ttl = F.col("ttl_s")
    sets_expiry = F.col("op").isin("EXPIRE", "SET") & ttl.isNotNull()
    clears = ((F.col("op") == "SET") & ttl.isNull()) | (F.col("op") == "PERSIST")
    setting = F.when(sets_expiry, F.struct(F.col("ts").cast("timestamp_ntz").alias("ts"), ttl.cast("decimal(20,0)").alias("ttl")))
    per_key = seen.groupBy("key").agg(F.max_by(setting, F.when(sets_expiry | clears, F.col("seq"))).alias("set"))
    passed = F.timestamp_diff("MICROSECOND", F.col("set.ts"), instant).cast("decimal(20,0)")
    alive = per_key.where(F.col("set").isNull() | (F.col("set.ttl") * 1_000_000 > passed))
    seconds = F.col("set.ttl").cast("decimal(18,6)")
    expires = F.when(F.col("set").isNotNull(), F.col("set.ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds))
    return alive.select("key", expires.alias("expires_at")).select(
        "key",
        "expires_at",
        F.timestamp_diff("SECOND", instant, F.col("expires_at")).cast("bigint").alias("seconds_left"),
    )


def command_kind(op: Column) -> Column:
    """Data type a command acts on: string, hash, list, set or zset."""
    return (
        F.when(op.isin(STRING_COMMANDS), F.lit("string"))
        .when(op.startswith("H"), F.lit("hash"))
        .when(op.startswith("L") | (op.startswith("R") & op.endswith("PUSH")), F.lit("list"))
        .when(op.startswith("S"), F.lit("set"))
        .when(op.startswith("Z"), F.lit("zset"))
    )


def key_search(log: DataFrame, pattern: str) -> DataFrame:
    """Keys matching a glob, counted by the kind of their last command."""
    matching = normalized(log).where(F.col("key").rlike(glob_to_regex(pattern)))
    kinds = matching.groupBy("key").agg(F.max_by(command_kind(F.col("op")), "seq").alias("kind"))
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("keys"))


def value_lookup(log: DataFrame) -> DataFrame:
    """Every key named in the log with its current string value and whether it has one."""
    keys = log.select("key").distinct()
    current = latest_values(log)
    return keys.join(current, "key", "left").select(
        "key", "value", F.col("value").isNotNull().alias("found")
    )


def byte_ranges(values: DataFrame, head_stop: int = 4, tail_start: int = -3) -> DataFrame:
    """Byte length and lower-case hex of bytes ``0..head_stop`` and ``tail_start..-1`` of each value."""
    b = F.encode(F.col("value"), "UTF-8")
    n = F.octet_length(b)
    head = F.substring(b, 1, head_stop + 1)
    tail_from = F.greatest(n + F.lit(tail_start), F.lit(0))
    tail = F.substring(b, tail_from + 1, -tail_start)
    return values.select(
        "key",
        n.alias("byte_len"),
        F.lower(F.hex(head)).alias("head_hex"),
        F.lower(F.hex(F.when(n > 0, tail).otherwise(F.lit(b"")))).alias("tail_hex"),
    )


def overwrite_at(values: DataFrame, offset_col: str, text_col: str) -> DataFrame:
    """Writes ``text`` into each value's UTF-8 bytes at a zero-based byte offset.

    A value shorter than the offset is first padded with zero bytes; bytes
    past the written text are kept. Returns ``key``, the new ``value`` bytes
    and their length. A null value counts as empty.
    """
    b = F.coalesce(F.encode(F.col("value"), "UTF-8"), F.lit(b""))
    text = F.encode(F.col(text_col), "UTF-8")
    offset = F.col(offset_col).cast("int")
    padded = F.when(F.octet_length(b) < offset, F.rpad(b, offset, F.lit(b"\x00"))).otherwise(b)
    written = F.concat(F.substring(padded, 1, offset), text, F.substring(padded, offset + F.octet_length(text) + 1, 2**31 - 1))
    return values.select("key", written.alias("value"), F.octet_length(written).alias("length"))


def insert_if_all_new(current: DataFrame, batch: DataFrame, key: str = "key") -> tuple[DataFrame, bool]:
    """Adds ``batch`` to ``current`` only when none of its keys exists yet (all or nothing).

    The decision is one existence check of the conflicting keys; returns the
    resulting table and whether the batch was applied.
    """
    conflicts = batch.select(key).join(current.select(key), key, "left_semi")
    if conflicts.isEmpty():
        return current.unionByName(batch), True
    return current, False


# ---------------------------------------------------------------- sets


def set_members(log: DataFrame) -> DataFrame:
    """Current ``(key, member)`` pairs after SADD and SREM, the last per pair winning."""
    cmds = _ops(log, ["SADD", "SREM"]).where(F.col("field").isNotNull())
    last = cmds.groupBy("key", F.col("field").alias("member")).agg(F.max_by("op", "seq").alias("op"))
    return last.where(F.col("op") == "SADD").select("key", "member")


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Adds the number of rows sharing ``key``; counted by aggregation and joined back.

    A join rather than a window keeps a huge key out of a single task:
    adaptive execution splits its skewed partition.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return rows.join(sizes, key)


def set_intersection(members: DataFrame, keys: list[str]) -> DataFrame:
    """Members present in every one of ``keys`` (a missing key is an empty set)."""
    scoped = members.where(F.col("key").isin(keys))
    per_member = scoped.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    return per_member.where(F.col("n") == len(set(keys))).select("member")


def set_union(members: DataFrame, keys: list[str]) -> DataFrame:
    return members.where(F.col("key").isin(keys)).select("member").distinct()


def set_difference(members: DataFrame, keys: list[str]) -> DataFrame:
    """Members of ``keys[0]`` found in none of the other keys."""
    first, others = keys[0], keys[1:]
    scoped = members.where(F.col("key").isin(keys))
    per_member = scoped.groupBy("member").agg(
        F.max(F.col("key") == first).alias("in_first"),
        F.max(F.col("key").isin(others) if others else F.lit(False)).alias("in_other"),
    )
    return per_member.where(F.col("in_first") & ~F.col("in_other")).select("member")


def sample_member(members: DataFrame, seed: str) -> DataFrame:
    """A repeatable pick per set: the member with the smallest md5(seed || member), then the smallest member."""
    digest = F.md5(F.encode(F.concat(F.lit(seed), F.col("member")), "UTF-8"))
    picked = members.groupBy("key").agg(F.min(F.struct(digest.alias("d"), F.col("member").alias("m"))).alias("p"))
    return picked.select("key", F.col("p.m").alias("member"))


def pop_sample(members: DataFrame, seed: str) -> tuple[DataFrame, DataFrame]:
    """The repeatable pick of every set and the sets with that member removed."""
    picked = sample_member(members, seed)
    return picked, members.join(picked, ["key", "member"], "left_anti")


# ---------------------------------------------------------------- hashes


def hash_fields(log: DataFrame) -> DataFrame:
    """Current ``(key, field, value)`` after HSET and HDEL, the last per field winning."""
    cmds = _ops(log, ["HSET", "HDEL"]).where(F.col("field").isNotNull())
    cmds = cmds.where((F.col("op") == "HDEL") | F.col("value").isNotNull())
    last = cmds.groupBy("key", "field").agg(F.max_by(F.struct("op", "value"), "seq").alias("w"))
    return last.where(F.col("w.op") == "HSET").select("key", "field", F.col("w.value").alias("value"))


def hash_maps(fields: DataFrame) -> DataFrame:
    """One field-to-value map per hash."""
    return fields.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("attrs")
    )


def hash_lookup(fields: DataFrame, wanted: str) -> DataFrame:
    """Field count, sorted field names and the value of one field per hash."""
    return fields.groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("field_count"),
        F.array_sort(F.collect_list("field")).alias("fields"),
        F.max(F.col("field") == wanted).alias("has_field"),
        F.max(F.when(F.col("field") == wanted, F.col("value"))).alias("field_value"),
    )


# ---------------------------------------------------------------- lists


def list_pushes(log: DataFrame) -> DataFrame:
    """LPUSH and RPUSH commands with a value, once each."""
    return once(_ops(log, ["LPUSH", "RPUSH"]).where(F.col("value").isNotNull())).select("seq", "key", "op", "value")


def ordered_lists(pushes: DataFrame) -> DataFrame:
    """``(key, pos, value, seq)``: head pushes newest first, then tail pushes oldest first."""
    side = F.when(F.col("op") == "LPUSH", F.lit(0)).otherwise(F.lit(1))
    order = F.when(F.col("op") == "LPUSH", -F.col("seq")).otherwise(F.col("seq"))
    keyed = pushes.withColumn("_side", side).withColumn("_order", order)
    placed = positions_within(keyed, ["key"], ["_side", "_order"], name="pos")
    return placed.select("key", F.col("pos").cast("int").alias("pos"), "value", "seq")


LIST_EDIT_SCHEMA = "key string, pos int, value string"


def _apply_list_command(items: list[str], op: str, value, amount) -> list[str]:
    """One list command applied to a list held in memory."""
    has_value = value is not None
    if op == "LPUSH" and has_value:
        items.insert(0, value)
    elif op == "RPUSH" and has_value:
        items.append(value)
    elif op == "LSET" and has_value and amount is not None:
        i = int(amount)
        i = len(items) + i if i < 0 else i
        if 0 <= i < len(items):
            items[i] = value
    elif op == "LREM" and has_value and amount is not None:
        count = int(amount)
        hits = [i for i, v in enumerate(items) if v == value]
        if count > 0:
            hits = hits[:count]
        elif count < 0:
            hits = hits[count:]
        drop = set(hits)
        items = [v for i, v in enumerate(items) if i not in drop]
    return items


def _replay_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replays the lists of one partition, whose rows arrive sorted by key and seq.

    Only the list being replayed is held in memory; finished lists are
    emitted as Arrow batches.
    """
    schema = pa.schema([("key", pa.string()), ("pos", pa.int32()), ("value", pa.string())])
    current, items = None, []
    out_keys, out_pos, out_values = [], [], []

    def finish():
        out_keys.extend([current] * len(items))
        out_pos.extend(range(len(items)))
        out_values.extend(items)

    for batch in batches:
        cols = batch.to_pydict()
        for key, op, value, amount in zip(cols["key"], cols["op"], cols["value"], cols["amount"]):
            if key != current:
                if current is not None:
                    finish()
                current, items = key, []
            items = _apply_list_command(items, op, value, amount)
        if out_keys:
            yield pa.RecordBatch.from_arrays([pa.array(out_keys), pa.array(out_pos, pa.int32()), pa.array(out_values)], schema=schema)
            out_keys, out_pos, out_values = [], [], []
    if current is not None:
        finish()
    if out_keys:
        yield pa.RecordBatch.from_arrays([pa.array(out_keys), pa.array(out_pos, pa.int32()), pa.array(out_values)], schema=schema)


def _left_after_removals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Elements (key, place, value) that removals leave, from commands sorted by key, value and seq.

    Only the places of one value in one list are held at a time.
    """

    def left() -> Iterator[tuple]:
        for (key, value), commands in groupby(rows_of(batches), key=lambda row: row[:2]):
            places: deque = deque()
            for _, _, op, place, count in commands:
                if op == "LPUSH":
                    places.appendleft(place)
                elif op == "RPUSH":
                    places.append(place)
                elif abs(count) >= len(places) or not count:
                    places.clear()
                else:
                    for _ in range(abs(count)):
                        places.popleft() if count > 0 else places.pop()
            yield from ((key, place, value) for place in places)

    return in_batches(left(), pa.schema([("key", pa.string()), ("place", pa.int64()), ("value", pa.string())]))


def edited_lists(log: DataFrame) -> DataFrame:
    """Final lists after pushes, LSET by index and LREM by count and value.

    Every pushed element has a fixed place: 0, 1, ... to the tail and -1, -2,
    ... to the head. Without removals an index means the place that follows
    from the pushes so far, so the last write to each place wins. Without
    LSET, elements of different values never affect each other, so removals
    are worked out per list and value. Both spread a busy list over many
    tasks. Only lists with LSET and LREM are replayed whole, each in one task.
    """
    index = F.col("amount").try_cast("bigint")
    edits = F.col("op").isin("LSET", "LREM")
    usable = F.col("value").isNotNull() & (~edits | index.isNotNull())
    cmds = once(_ops(log, ["LPUSH", "RPUSH", "LSET", "LREM"]).where(usable)).select("seq", "key", "op", "value", index.alias("amount"))
    kinds = cmds.groupBy("key").agg(
        F.max(F.col("op") == "LSET").alias("set"), F.max(F.col("op") == "LREM").alias("removed"), F.count_if(F.col("op") == "LPUSH").alias("heads")
    )
    cmds = cut_lineage(cmds.join(kinds, "key"))
    both = F.col("set") & F.col("removed")
    placed = running_sums(cmds.where(~both), ["key"], ["seq"], {"before": F.col("op") == "LPUSH", "after": F.col("op") == "RPUSH"})
    amount, size = F.col("amount"), F.col("before") + F.col("after")
    place = (
        F.when(F.col("op") == "LPUSH", -F.col("before") - 1)
        .when(F.col("op") == "RPUSH", F.col("after"))
        .when((F.col("op") == "LSET") & (amount >= 0) & (amount < size), amount - F.col("before"))
        .when((F.col("op") == "LSET") & (amount < 0) & (amount >= -size), amount + F.col("after"))
    )
    placed = placed.withColumn("place", place)
    written = placed.where(~F.col("removed") & F.col("place").isNotNull()).groupBy("key", "heads", "place").agg(F.max_by("value", "seq").alias("value"))
    left = (
        placed.where("removed")
        .repartition("key", "value")
        .sortWithinPartitions("key", "value", "seq")
        .select("key", "value", "op", "place", "amount")
        .mapInArrow(_left_after_removals, "key string, place long, value string")
    )
    replayed = (
        cmds.where(both)
        .repartition("key")
        .sortWithinPartitions("key", "seq")
        .select("key", "op", "value", "amount")
        .mapInArrow(_replay_lists, LIST_EDIT_SCHEMA)
    )
    whole = written.select("key", (F.col("place") + F.col("heads")).cast("int").alias("pos"), "value")
    shortened = positions_within(left, ["key"], ["place"]).select("key", F.col("pos").cast("int").alias("pos"), "value")
    return whole.unionByName(shortened).unionByName(replayed)


def list_slice(lists: DataFrame, start: int, stop: int) -> DataFrame:
    """Elements with ``start <= pos <= stop`` per list; negative bounds count from the end, clamped."""
    sized = with_group_size(lists, "key", "_n")
    lo = F.lit(start) if start >= 0 else F.col("_n") + F.lit(start)
    hi = F.lit(stop) if stop >= 0 else F.col("_n") + F.lit(stop)
    lo = F.greatest(lo, F.lit(0))
    hi = F.least(hi, F.col("_n") - 1)
    return sized.where((F.col("pos") >= lo) & (F.col("pos") <= hi)).select("key", "pos", "value")


def sorted_list_values(lists: DataFrame) -> DataFrame:
    """Each list's values in UTF-8 byte order with their 0-based rank."""
    ranked = positions_within(lists, ["key"], ["value", "seq"], name="rank")
    return ranked.select("key", F.col("rank").cast("int").alias("rank"), "value")


def numeric_sorted_lists(lists: DataFrame) -> DataFrame:
    """Each list sorted as numbers; a list holding any non-numeric value is rejected whole.

    Numeric lists give one row per element with its rank; a rejected list
    gives one row with ``rejected`` true and null rank and value.
    """
    valued = lists.withColumn("_num", parse_decimal(F.col("value")))
    verdict = valued.groupBy("key").agg(F.min(F.col("_num").isNotNull()).alias("_ok"))
    numeric = valued.join(verdict.where("_ok"), "key", "left_semi")
    ranked = positions_within(numeric, ["key"], ["_num", "seq"], name="rank").select(
        "key", F.col("rank").cast("int").alias("rank"), "value", F.lit(False).alias("rejected")
    )
    rejected = verdict.where(~F.col("_ok")).select(
        "key", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("value"), F.lit(True).alias("rejected")
    )
    return ranked.unionByName(rejected)


# ---------------------------------------------------------------- sorted sets


def score_table(log: DataFrame) -> DataFrame:
    """Current ``(key, member, score)`` after ZADD, ZINCRBY and ZREM.

    The last ZADD or ZREM of a member resets it (to its amount, or to
    absent); ZINCRBY amounts after that reset are added, an absent member
    starting at 0. Resets are found per member by aggregation and the later
    increments are summed in a second keyed aggregation.
    """
    cmds = _ops(log, ["ZADD", "ZINCRBY", "ZREM"]).where(F.col("field").isNotNull())
    cmds = cmds.where((F.col("op") == "ZREM") | F.col("amount").isNotNull()).withColumnRenamed("field", "member")
    resets = cmds.where(F.col("op") != "ZINCRBY").groupBy("key", "member").agg(
        F.max_by(F.struct("seq", "op", "amount"), "seq").alias("r")
    )
    increments = once(cmds.where(F.col("op") == "ZINCRBY")).select("key", "member", "seq", "amount")
    later = increments.join(resets, ["key", "member"], "left").where(
        F.col("r").isNull() | (F.col("seq") > F.col("r.seq"))
    )
    added = later.groupBy("key", "member").agg(F.sum("amount").alias("inc"))
    both = resets.join(added, ["key", "member"], "full")
    live = both.where((F.col("r.op") == "ZADD") | F.col("inc").isNotNull())
    base = F.when(F.col("r.op") == "ZADD", F.col("r.amount")).otherwise(F.lit(0.0))
    return live.select("key", "member", (base + F.coalesce(F.col("inc"), F.lit(0.0))).alias("score"))


def score_ranks(scores: DataFrame) -> DataFrame:
    """0-based rank by (score, member) ascending and the exact reverse rank, per key."""
    ranked = positions_within(scores, ["key"], ["score", "member"], name="rank")
    sized = with_group_size(ranked, "key", "_n")
    return sized.select("key", "member", "score", "rank", (F.col("_n") - 1 - F.col("rank")).alias("rev_rank"))


def top_scores(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best members per key by score then member, both descending.

    A row-number filter lets Spark keep only the top ``k`` per key in each
    task before the shuffle, so a huge ranking moves at most ``k`` rows per
    task.
    """
    w = Window.partitionBy("key").orderBy(F.col("score").desc(), F.col("member").desc())
    ranked = scores.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") <= k).select(
        "key", (F.col("_rn") - 1).cast("bigint").alias("rev_rank"), "member", "score"
    )


def rank_range(ranks: DataFrame, start: int, stop: int, remove: bool = False) -> DataFrame:
    """Members whose 0-based rank lies in ``[start, stop]`` per key; negative bounds count from the end.

    ``ranks`` carries ``rank`` and ``rev_rank`` (see ``score_ranks``), so the
    ranking's size is ``rank + rev_rank + 1`` on every row and no extra count
    is needed. With ``remove`` the members outside the range are kept
    instead, which is the ranking after removing that rank range.
    """
    n = F.col("rank") + F.col("rev_rank") + 1
    lo = F.greatest(F.lit(start) if start >= 0 else n + F.lit(start), F.lit(0))
    hi = F.least(F.lit(stop) if stop >= 0 else n + F.lit(stop), n - 1)
    inside = (F.col("rank") >= lo) & (F.col("rank") <= hi)
    return ranks.where(~inside if remove else inside).select("key", "rank", "member", "score")


def score_band_members(scores: DataFrame, lo: float, hi: float, remove: bool = False) -> DataFrame:
    """Members with ``lo <= score <= hi``, or with ``remove`` the ranking after deleting them."""
    inside = F.col("score").between(lo, hi)
    return scores.where(~inside if remove else inside)


def score_band_counts(scores: DataFrame, lo: float, hi: float) -> DataFrame:
    """Members per key whose score lies in ``[lo, hi]``."""
    return scores.groupBy("key").agg(F.count_if(F.col("score").between(lo, hi)).alias("in_band"))


def combined_scores(scores: DataFrame, keys: list[str], weights: list[float] | None = None, aggregate: str = "sum") -> DataFrame:
    """Weighted union of rankings (SUM, MIN or MAX) with a flag for members in every ranking."""
    weights = weights or [1.0] * len(keys)
    weight = F.lit(None).cast("double")
    for k, w in zip(reversed(keys), reversed(weights)):
        weight = F.when(F.col("key") == k, F.lit(float(w))).otherwise(weight)
    scoped = scores.where(F.col("key").isin(keys)).withColumn("_w", weight * F.col("score"))
    combine = {"sum": F.sum, "min": F.min, "max": F.max}[aggregate.lower()]
    return scoped.groupBy("member").agg(
        combine("_w").alias("score"), (F.count_distinct("key") == len(set(keys))).alias("in_all")
    )
