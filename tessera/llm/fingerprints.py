"""Finding near duplicates by fingerprints that differ in a few bits.

A document's fingerprint sums up the hashes of its shingles bit by bit, so that
similar documents have similar fingerprints. Two fingerprints that differ in
four bits meet half-way: changing two bits of each can give the same value.
Every fingerprint therefore stands for all variants within half the radius,
and those that share a variant are linked.

The variants are not sent over the network one by one. They are dealt out by
the parity of a few sets of bits, which changing two bits can only alter in a
few ways. A fingerprint goes once to each group of parts that it can reach, and
its variants there are written out on arrival, one part at a time. Parts are
small enough to be compared at once; groups only have to be small enough to be
sent, so that a larger table has more parts but hardly more copies of a fingerprint.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import components
from tessera.llm.stored import stored
from tessera.llm.words import SPACED_LOWER
from tessera.sources.tables import read_table

SEED = 42
#: Shingles hashed at a time, and variants compared at a time.
SHINGLES_AT_ONCE, VARIANTS_AT_ONCE = 1 << 16, 1 << 22
#: Fingerprints sent to one group of parts, and the least number of sets of bits whose parities make the groups.
FINGERPRINTS_AT_ONCE, GROUP_SETS = 1 << 19, 6

_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
#: All changes of up to two bits.
CHANGES = np.concatenate([[np.uint64(0)], _BIT, (_BIT[:, None] ^ _BIT)[np.triu_indices(64, 1)]])


def _fingerprint(text: bytes, size: int) -> int:
    """Signed 64-bit fingerprint; a bit is set if it is in over half of the shingle hashes, repeats included."""
    joined = b" ".join(text.translate(SPACED_LOWER).split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(spaces) + 2 - size)
    starts, ends = np.append(0, spaces + 1)[:n], np.append(spaces, len(joined))[-n:]
    ones = np.zeros(64, np.int64)
    for low in range(0, n, SHINGLES_AT_ONCE):
        cuts = zip(starts[low : low + SHINGLES_AT_ONCE].tolist(), ends[low : low + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprint(text: Column, size: int) -> Column:
    """Fingerprint of a text column by shingles of ``size`` words, A-Z in lower case.

    A text of fewer words is one shingle; null and one without words give zero.
    """

    @F.arrow_udf("bigint")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or b"", size) for t in column.cast(pa.binary())], pa.int64())

    return fingerprints.asNondeterministic()(text)


def _parity(values: np.ndarray, sets: int) -> np.ndarray:
    """Number made of the parities of ``sets`` sets of bits; every bit is in one of them."""
    parities = [np.bitwise_count(values & np.bitwise_xor.reduce(_BIT[i::sets])) & 1 for i in range(sets)]
    return sum(p.astype(np.int64) << i for i, p in enumerate(parities))


def _lowest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest that it reaches over the links between ``a`` and ``b``."""
    lowest = np.arange(n)
    while (lowest[a] != lowest[b]).any():
        least = np.minimum(lowest[a], lowest[b])
        np.minimum.at(lowest, lowest[a], least)
        np.minimum.at(lowest, lowest[b], least)
        while (lowest != lowest[lowest]).any():
            lowest = lowest[lowest]
    return lowest


def _meetings(values: np.ndarray, part: int, sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``values`` whose fingerprints share a variant in ``part``.

    All that share one variant are at most four bits apart from each other, so
    linking each to the next one joins them all.
    """
    towards, reached = _parity(CHANGES, sets), _parity(values, sets) ^ part
    steps = [(np.flatnonzero(reached == way), CHANGES[towards == way]) for way in np.unique(reached)]
    turns = math.ceil(sum(len(owners) * len(changes) for owners, changes in steps) / VARIANTS_AT_ONCE)
    pairs = []
    for turn in range(turns):
        variants, places = [], []
        for owners, changes in steps:
            for change in changes:
                variant = values[owners] ^ change
                mine = slice(None) if turns == 1 else variant % np.uint64(turns) == turn
                variants.append(variant[mine])
                places.append(owners[mine].astype(np.int32))
        variant, place = np.concatenate(variants), np.concatenate(places)
        order = np.argsort(variant)
        same = np.flatnonzero(variant[order[1:]] == variant[order[:-1]])
        a, b = place[order[same]].astype(np.int64), place[order[same + 1]].astype(np.int64)
        pairs.append(np.unique(np.minimum(a, b) * len(values) + np.maximum(a, b)))
    return np.divmod(np.concatenate(pairs), max(1, len(values)))


def _ways(sets: int) -> np.ndarray:
    """How changing up to two bits can alter the number that ``_parity`` makes of ``sets`` sets."""
    return np.unique(_parity(CHANGES, sets))


def _dealt(count: int) -> tuple[int, int]:
    """Numbers of sets of bits for ``count`` fingerprints: those that tell the parts apart, and the first of them, which tell the groups."""
    sets = max(1, math.ceil(math.log2(max(1, count * len(CHANGES)) / (VARIANTS_AT_ONCE / 2))))
    fits = (first for first in range(GROUP_SETS, sets) if count * len(_ways(first)) <= FINGERPRINTS_AT_ONCE << first)
    return sets, next(fits, sets)


def links(distinct: DataFrame) -> DataFrame:
    """(a, b) linking the fingerprints of ``distinct`` (fingerprint) that differ in four bits or fewer, straight or by way of others.

    Each part returns one link per fingerprint at most, however many are alike.
    """
    sets, first = _dealt(distinct.count())
    groups = 1 << first
    reached = np.isin(np.arange(1 << sets), _ways(sets))

    def linked(values: np.ndarray, part: int) -> pa.Table:
        a, b = _meetings(values, part, sets)
        near = np.bitwise_count(values[a] ^ values[b]) <= 4
        lowest = _lowest_linked(a[near], b[near], len(values))
        joined = np.flatnonzero(lowest != np.arange(len(values)))
        return pa.table({"a": values[joined].view(np.int64), "b": values[lowest[joined]].view(np.int64)})

    def meet(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        own = _parity(values, sets)
        parts = ((values[reached[own ^ part]], part) for part in range(key[0].as_py(), 1 << sets, groups))
        return pa.concat_tables(linked(mine, part) for mine, part in parts if len(mine))

    own = F.arrow_udf(lambda column: pa.array(_parity(column.to_numpy().view(np.uint64), sets) % groups), "bigint")
    ways = F.array(*map(F.lit, np.unique(_ways(sets) % groups).tolist()))
    spread = distinct.select("fingerprint", own("fingerprint").alias("own")).select(
        "fingerprint", F.explode(F.transform(ways, lambda way: way.bitwiseXOR(F.col("own")))).alias("group")
    )
    return spread.groupBy("group").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, size: int = 5) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their fingerprints differ in four bits or fewer;
    a component is named by its smallest doc_id. Texts without words all have
    the fingerprint zero and are linked like any other. A row whose doc_id is
    null links nothing and has no component. Repeated rows are kept.
    """
    marked = stored(documents.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint")), "fingerprints")
    classes = stored(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    named = lambda end: classes.select(F.col("fingerprint").alias(f"f_{end}"), F.col("least").alias(end))
    linked = links(classes.select("fingerprint")).withColumnsRenamed({"a": "f_a", "b": "f_b"})
    placed = components(linked.join(named("a"), "f_a").join(named("b"), "f_b"))
    groups = classes.join(placed.withColumnRenamed("node", "least"), "least", "left").select("fingerprint", F.coalesce("component", "least").alias("component_id"))
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of every document, by shingles of four words."""
    groups = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), size=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
