"""Values that travel between keys: the state of a string store after renames and expiry.

A rename moves a value, and the time at which it expires, from one key to
another, so what a key holds can depend on a long chain of other keys. The
chain is not replayed. Between two renames the history of a key boils down to
one step: the value was replaced, it expired, or it passed on with its old or a
new expiry. Such steps can be joined before anything is known about the value
that enters them. Every round joins each step with the one before it, so that
the open stretches double in length and a chain of a thousand renames takes
about ten rounds.

Only renames take part in the rounds. What happens between them is found with
one pass over all commands in range buckets, which splits the history of a busy
key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keyed import normalized, once
from tessera.operators.ordering import latest_events, range_buckets
from tessera.session import cut_lineage

#: Microseconds, counted from the instant of the snapshot.
TIME = "decimal(38,0)"
#: The key that a rename leaves, and the one that it fills.
SOURCE, TARGET = 0, 1
RENAMES = ["RENAME", "RENAMENX"]
EXPIRY = ["EXPIRE", "PERSIST"]


def _content(present, value=None, expires=None, seq=None, side=None, since=None, renewed=None) -> Column:
    """What a key holds at some moment.

    With ``seq`` it is still open: whatever rename ``seq`` left on its ``side``,
    if that expires after ``since``; ``renewed`` tells that it got the expiry
    ``expires`` on the way. An open content is ``present`` if it is certain
    that there is a value, and null otherwise.
    """
    fields = {
        "present": (present, "boolean"), "value": (value, "string"), "expires": (expires, TIME), "seq": (seq, "bigint"),
        "side": (side, "int"), "since": (since, TIME), "renewed": (renewed, "boolean"),
    }
    return F.struct(*[(c if isinstance(c, Column) else F.lit(c)).cast(kind).alias(name) for name, (c, kind) in fields.items()])


def _nothing() -> Column:
    return _content(False)


def _over(expires: Column, at: Column) -> Column:
    """Whether something that expires then, or never if null, is gone at a moment."""
    return F.coalesce(expires <= at, F.lit(False))


def _known_absent(content: str) -> Column:
    return F.col(f"{content}.seq").isNull() & ~F.col(f"{content}.present")


def _contents(rows: DataFrame, settings: DataFrame) -> Column:
    """Joins ``rows`` (key, at, anchor) with the expiry settings since their anchor and adds ``content``, what the key holds at ``at``."""
    found = rows.join(
        settings.select(F.col("key").alias("_key"), "anchor_seq", "first_at", "expired", "last"),
        (F.col("key") == F.col("_key")) & (F.col("anchor.seq") == F.col("anchor_seq")),
        "left",
    )
    op, renewed = F.col("anchor.op"), F.col("last").isNotNull()
    expires = F.when(renewed, F.col("last.expires")).otherwise(F.col("anchor.expires"))
    gone = F.coalesce("expired", F.lit(False)) | _over(expires, F.col("at"))
    emptied = op.isNull() | (op == "DEL") | ((op == "RENAME") & (F.col("anchor.side") == SOURCE))
    moved = _content(
        None, expires=F.col("last.expires"), seq=F.col("anchor.seq"), side=F.col("anchor.side"), since=F.coalesce("first_at", "at"), renewed=renewed
    )
    content = F.when(emptied | gone, _nothing()).when(op == "SET", _content(True, F.col("anchor.value"), expires)).otherwise(moved)
    return found.withColumn("content", content).drop("_key", "anchor_seq", "first_at", "expired", "last")


def _joined(open_: str, earlier: str, certain: str) -> Column:
    """``open_`` after looking up what the rename it waits for left: ``earlier``, null while that is not decided."""
    o, e = (lambda f: F.col(f"{open_}.{f}")), (lambda f: F.col(f"{earlier}.{f}"))
    expires = F.when(o("renewed"), o("expires")).otherwise(e("expires"))
    lives = e("present") & ~_over(e("expires"), o("since"))
    decided = F.when(lives, _content(True, e("value"), expires)).otherwise(_nothing())
    since = F.when(e("renewed"), e("since")).otherwise(F.greatest(e("since"), o("since")))
    longer = _content(e("present"), expires=expires, seq=e("seq"), side=e("side"), since=since, renewed=o("renewed") | e("renewed"))
    stretched = F.when(e("renewed") & _over(e("expires"), o("since")), _nothing()).otherwise(longer)
    waiting = _content(
        F.when(F.col(certain), True), expires=o("expires"), seq=o("seq"), side=o("side"), since=o("since"), renewed=o("renewed")
    )
    return (
        F.when(o("seq").isNull(), F.col(open_))
        .when(F.col(earlier).isNull(), waiting)
        .when(e("seq").isNull(), decided)
        .otherwise(stretched)
    )


def _results(renames: DataFrame, timeless: bool) -> DataFrame:
    """(seq, side, left, certain): what each of ``renames`` (seq, op, source, target) leaves on both keys, null if not decided yet.

    A RENAME fills its target if the source holds something; a RENAMENX does
    so only if the target holds nothing. ``certain`` tells that something is
    left in any case; with expiry that cannot be known beforehand.
    """
    source, target, plain = F.col("source"), F.col("target"), F.col("op") == "RENAME"
    has = lambda side: F.coalesce(F.col(f"{side}.present"), F.lit(False))
    filled = (
        F.when(F.when(plain, has("source")).otherwise(_known_absent("target")), source)
        .when(F.when(plain, _known_absent("source")).otherwise(has("target")), target)
        .when(plain & _known_absent("target"), source)
        .when(~plain & _known_absent("source"), target)
    )
    kept = F.when(plain | _known_absent("target") | _known_absent("source"), _nothing()).when(has("target"), source)
    either = F.lit(timeless) & (has("source") | has("target"))
    sides = [
        F.struct(F.lit(TARGET).alias("side"), filled.alias("left"), either.alias("certain")),
        F.struct(F.lit(SOURCE).alias("side"), kept.alias("left"), F.lit(False).alias("certain")),
    ]
    return renames.select("seq", F.inline(F.array(*sides)))


def _look_up(rows: DataFrame, content: str, results: DataFrame) -> DataFrame:
    """``rows`` (seq, ...) with ``content`` joined to what the rename that it waits for left."""
    earlier = results.select(F.col("seq").alias("_seq"), F.col("side").alias("_side"), F.col("left").alias("_left"), F.col("certain").alias("_certain"))
    # Rows that wait for nothing match nothing; their own seq spreads them over the tasks.
    awaited = (F.coalesce(f"{content}.seq", "seq") == F.col("_seq")) & (F.col(f"{content}.side") == F.col("_side"))
    return rows.join(earlier, awaited, "left").withColumn(content, _joined(content, "_left", "_certain")).drop("_seq", "_side", "_left", "_certain")


def _settled(renames: DataFrame, timeless: bool) -> DataFrame:
    """``renames`` with both contents decided, in rounds that double the stretches joined so far."""
    renames = cut_lineage(renames)
    while not renames.where("source.seq is not null or target.seq is not null").isEmpty():
        results = _results(renames, timeless)
        renames = cut_lineage(_look_up(_look_up(renames, "source", results), "target", results))
    return renames


def contents_after(commands: DataFrame, timeless: bool) -> DataFrame:
    """(key, value, expires) of every key that holds a value after ``commands``, at time zero.

    ``commands`` has the columns seq, at, op, key, field, value and expires; op
    is one of SET, DEL, EXPIRE, PERSIST, RENAME and RENAMENX. A value is gone
    from the first command on its key at or after its expiry. ``timeless``
    promises that nothing expires, which settles more chains early.
    """
    common = ["seq", "at", "op", "value", "expires"]
    touched = commands.select("key", F.lit(SOURCE).alias("side"), *common).unionByName(
        commands.where(F.col("op").isin(RENAMES)).select(F.col("field").alias("key"), F.lit(TARGET).alias("side"), *common)
    )
    anchors, anchor = ~F.col("op").isin(EXPIRY), ["seq", "side", "op", "value", "expires"]
    events = latest_events(
        range_buckets(touched, ["key"], ["seq"]), ["key"], ["seq"], {"anchor": (anchors, anchor), "previous": (F.lit(True), ["expires"])}
    )
    events = cut_lineage(events.where(F.col("op").isin(RENAMES + EXPIRY)).select("key", "side", "seq", "at", "op", "expires", "anchor", "previous"))
    settings = events.where(F.col("op").isin(EXPIRY) & F.col("anchor").isNotNull()).groupBy("key", F.col("anchor.seq").alias("anchor_seq")).agg(
        F.min_by("at", "seq").alias("first_at"),
        F.max(_over(F.col("previous.expires"), F.col("at"))).alias("expired"),
        F.max_by(F.struct("expires"), "seq").alias("last"),
    )
    sides = _contents(events.where(F.col("op").isin(RENAMES)), settings)
    renames = sides.groupBy("seq", "op").agg(
        F.any_value(F.when(F.col("side") == SOURCE, F.col("content")), ignoreNulls=True).alias("source"),
        F.any_value(F.when(F.col("side") == TARGET, F.col("content")), ignoreNulls=True).alias("target"),
    )
    last = touched.where(anchors).groupBy("key").agg(F.max_by(F.struct(*anchor), "seq").alias("anchor"))
    final = _contents(last.withColumn("at", F.lit(0).cast(TIME)), settings).withColumn("seq", F.col("anchor.seq"))
    held = _look_up(final, "content", _results(_settled(renames, timeless), timeless))
    return held.where("content.present").select("key", "content.value", "content.expires")


def _moving_commands(log: DataFrame, ops: list[str]) -> DataFrame:
    """The commands of ``log`` among ``ops`` that can change anything, once each."""
    op, other = F.col("op"), F.col("field")
    usable = (
        ((op == "SET") & F.col("value").isNotNull())
        | op.isin("DEL", *EXPIRY)
        | (op.isin(RENAMES) & other.isNotNull() & (other != F.col("key")))
    )
    return once(normalized(log).where(op.isin(ops) & usable))


def renamed_values(log: DataFrame) -> DataFrame:
    """(key, value) after SET, DEL, RENAME and RENAMENX; nothing expires.

    RENAME overwrites its target, RENAMENX only fills one that holds nothing.
    A rename from an absent key, to null or to the same key changes nothing.
    """
    commands = _moving_commands(log, ["SET", "DEL", *RENAMES])
    never = F.lit(None).cast(TIME)
    return contents_after(commands.withColumns({"at": never, "expires": never}), timeless=True).select("key", "value")


def live_values(log: DataFrame, as_of: str) -> DataFrame:
    """(key, value, seconds_left) of the keys that hold a value at ``as_of``, with the whole seconds until it expires.

    Commands after ``as_of`` do not count. SET stores a value that expires
    after ``ttl_s`` seconds, or never if that is null; EXPIRE and PERSIST change
    the expiry of a present key; a rename takes it along. A value is gone once
    a command meets its key at or after the expiry, and for good.
    """
    instant = F.lit(as_of).cast("timestamp_ntz")
    at = F.timestamp_diff("MICROSECOND", instant, F.col("ts").cast("timestamp_ntz")).cast(TIME)
    no_expiry = (F.upper("cmd") == "EXPIRE") & F.col("ttl_s").isNull()
    known = log.where((F.col("ts").cast("timestamp_ntz") <= instant) & ~no_expiry)
    commands = _moving_commands(known, ["SET", "DEL", *EXPIRY, *RENAMES]).withColumn("at", at)
    lifetime = F.when(F.col("op").isin("SET", "EXPIRE"), F.col("ttl_s")).cast("decimal(20,0)") * 1_000_000
    held = contents_after(commands.withColumn("expires", (F.col("at") + lifetime).cast(TIME)), timeless=False)
    return held.select("key", "value", F.floor(F.col("expires") / 1_000_000).cast("bigint").alias("seconds_left"))
