"""Grouping near-duplicate documents with SetSketch registers.

Every document is a set of word shingles. A SetSketch holds, for each of a
number of registers, the exponent of the smallest of exponentially distributed
values drawn by the set's elements: registers of two sketches merge by their
maximum, and agree about as often as the sets overlap. Bands of registers find
candidates, the joint likelihood of both sketches drops those that cannot be
similar enough, and the full sets confirm the rest. Where many documents share
a band, those not yet grouped together also meet by their rarest shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.words import SPACED_LOWER, chunks, hash_windows, hash_words, mix, owners
from tessera.sources.tables import read_table

#: A band of 4 registers agrees for 41 % of the pairs with a similarity of 0.8, so such a pair shares 26 of 64 bands.
BANDS, ROWS = 64, 4
REGISTERS = BANDS * ROWS
BASE = 1.001
#: Seven standard deviations of the estimate.
MARGIN = 0.25
#: Rows of 64 bits that tell which documents are wanted: at most so many are broadcast, however many documents there are.
BIT_ROWS = 1 << 19
SKETCH = "struct<n:bigint,low:bigint,high:bigint,bands:array<bigint>,registers:binary>"


def _shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and the text that each belongs to."""
    words, offsets = hash_words(texts, SPACED_LOWER)
    owner = owners(offsets)
    whole = np.flatnonzero(owner[: max(0, len(owner) - size + 1)] == owner[size - 1 :])
    hashes, texts_of = hash_windows(words, size)[whole], owner[whole]
    short = [i for i in np.flatnonzero(np.diff(offsets) < size) if offsets[i] < offsets[i + 1]]
    if short:
        single = [hash_windows(words[offsets[i] : offsets[i + 1]], offsets[i + 1] - offsets[i])[0] for i in short]
        hashes, texts_of = np.append(hashes, np.array(single, np.uint64)), np.append(texts_of, short)
    order = np.lexsort((hashes, texts_of))
    hashes, texts_of = hashes[order], texts_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts_of[1:] != texts_of[:-1])
    return hashes[new], texts_of[new]


def _registers(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """SetSketch registers of ``n`` sets.

    Each element draws points in time, at a rate of one per register and in a
    random register each; a register keeps the exponent of its earliest point.
    An element stops once its time passes the latest register of its set.
    """
    earliest = np.full(n * REGISTERS, np.inf)
    time, drawn = np.zeros(len(elements)), 0
    while len(elements):
        draws = max(1, 200_000 // len(elements))
        steps = np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(elements[:, None] + steps)
        points = time[:, None] - np.cumsum(np.log(((random >> np.uint64(11)) + 0.5) / 2**53), axis=1) / REGISTERS
        place = owner[:, None] * REGISTERS + (random & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(earliest, place.ravel(), points.ravel())
        time, drawn = points[:, -1], drawn + draws
        going = time < earliest.reshape(n, REGISTERS).max(axis=1)[owner]
        elements, owner, time = elements[going], owner[going], time[going]
    exponents = np.zeros(n * REGISTERS, np.uint16)
    some = np.isfinite(earliest)
    exponents[some] = np.clip(np.floor(1 - np.log(earliest[some]) / math.log(BASE)) + 20_000, 0, 65_535)
    return exponents.reshape(n, REGISTERS)


def set_sketch(text: Column, size: int) -> Column:
    """Struct of a text column: number of shingles, two hashes of the whole set, band keys and registers.

    A null text or one without words has no shingles; one of fewer words than
    ``size`` has its whole sequence as its only shingle.
    """

    @F.arrow_udf(SKETCH)
    def sketch(column: pa.Array) -> pa.Array:
        texts, rows = [t or b"" for t in column.cast(pa.binary()).to_pylist()], []
        for low, high in chunks(texts):
            elements, owner = _shingles(texts[low:high], size)
            count = np.bincount(owner, minlength=high - low)
            registers = _registers(elements, owner, high - low)
            both = np.zeros((2, high - low), np.uint64)
            np.add.at(both[0], owner, elements)
            np.add.at(both[1], owner, mix(elements))
            keys = np.zeros((high - low, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                keys = mix(keys + registers[:, row::ROWS])
            for i in range(high - low):
                rows.append((count[i], *both[:, i].view(np.int64), keys[i].view(np.int64) if count[i] else [], registers[i].tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n", "low", "high", "bands", "registers"])

    return sketch.asNondeterministic()(text)


def shingle_set(text: Column, size: int) -> Column:
    """The distinct shingles of a text column as sorted 64-bit hashes in a binary value."""

    @F.arrow_udf("binary")
    def shingles(column: pa.Array) -> pa.Array:
        texts, sets = [t or b"" for t in column.cast(pa.binary()).to_pylist()], []
        for low, high in chunks(texts):
            elements, owner = _shingles(texts[low:high], size)
            cuts = np.searchsorted(owner, np.arange(high - low + 1))
            sets += [elements[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.array(sets, pa.binary())

    return shingles.asNondeterministic()(text)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Similarity of pairs of sets that makes their registers (one pair per row) most likely."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)

    def likelihood(j: np.ndarray) -> np.ndarray:
        chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE)
        more, less = chance(u - v * j), chance(v - u * j)
        log = lambda x: np.log(np.maximum(x, 1e-300))
        return above * log(more) + below * log(less) + equal * log(1 - more - less)

    for _ in range(25):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        better = likelihood(left) < likelihood(right)
        low, high = np.where(better, left, low), np.where(better, high, right)
    return (low + high) / 2


def estimated_similarity(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    read = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)
    return pa.array(estimate(read(a), read(b), n_a.to_numpy(), n_b.to_numpy()))


def common_elements(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of elements that two sorted sets share."""

    def common(x: bytes, y: bytes) -> int:
        x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) else 0

    return pa.array([common(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.int64())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b): the smallest node that each reaches.

    Every round joins each node to its smallest neighbour, so that at least
    half of the remaining nodes disappear; the rounds grow with the logarithm
    of the number of nodes.
    """
    edges = stored(edges.select("a", "b"), "edges")
    placed = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("to")), "smallest-neighbours")
        if placed is None:
            placed = step.select("node", F.col("to").alias("component"))
        else:
            moved = placed.join(step.withColumnRenamed("node", "component"), "component", "left")
            placed = moved.select("node", F.coalesce("to", "component").alias("component"))
        placed = stored(placed, "components")
        edges = stored(
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    return placed if placed is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose doc_id is not in ``ids``, so that a join behind it shuffles less.

    Each id sets one bit by its hash, and the bits go to every task.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * BIT_ROWS))
    split = lambda df: df.withColumn("_row", F.shiftright(place, 6)).withColumn("_bit", F.pmod(place, F.lit(64)).cast("int"))
    bits = split(ids.select("doc_id")).groupBy("_row").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return split(rows).join(F.broadcast(bits), "_row").where("getbit(_bits, _bit) = 1").select(*rows.columns)


def chosen(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of ``rows`` whose doc_id is in ``ids``, a table of distinct doc_ids."""
    return likely_among(rows, ids).join(ids.select("doc_id"), "doc_id")  # Spark would move a semi join below the bits


def confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame, size: int, similarity: int) -> DataFrame:
    """The ``pairs`` (a, b) of document ids whose full shingle sets reach ``similarity`` percent."""
    pairs = stored(pairs, "pairs")
    paired = likely_among(classes.select("doc_id", "n", "registers"), pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")))
    side = lambda end: paired.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("registers").alias(f"r_{end}"))
    likely = stored(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
        .where(F.arrow_udf(estimated_similarity, "double")("r_a", "r_b", "n_a", "n_b") >= similarity / 100 - MARGIN)
        .select("a", "b", "n_a", "n_b"),
        "likely-pairs",
    )
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = stored(
        chosen(documents.select("doc_id", "text"), wanted).select("doc_id", shingle_set(F.col("text"), size).alias("elements")), "shingle-sets"
    )
    shared = F.arrow_udf(common_elements, "bigint")("e_a", "e_b")
    return (
        likely.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("e_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("e_b")), "b")
        .select("a", "b", "n_a", "n_b", shared.alias("shared"))
        .where(100 * F.col("shared") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("shared")))
        .select("a", "b")
    )


def candidates(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b), a < b, of documents in ``classes`` (doc_id, bands) that may be similar, and the doc_id of those in crowded buckets.

    Every document of a bucket is paired with its smallest and its largest
    one only, so that the pairs grow with the rows and not with their square.
    In a bucket that many dissimilar documents share, for a common passage,
    two similar ones may never meet its ends. The documents of buckets with
    more than two are therefore also compared in buckets of two bands each,
    which joins most groups; ``pairs_by_rare_shingles`` finds what is left.
    """
    keys = classes.select("doc_id", F.explode("bands").alias("key")).repartition("key")
    ends = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(ends, "key").select("doc_id", "first", "last", "n"), "shared-bands")
    direct = shared.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).union(shared.select("doc_id", "last"))
    turned = lambda by: F.concat(F.slice("bands", by + 1, BANDS), F.slice("bands", 1, by))
    joint = F.concat(*(F.zip_with("bands", turned(by), lambda x, y: F.xxhash64(x, y)) for by in (1, 2)))
    crowded = shared.where("n > 2").select("doc_id").distinct()
    keys = chosen(classes.select("doc_id", "bands"), crowded).select("doc_id", F.explode(joint).alias("key")).repartition("key")
    least = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return direct.union(keys.join(least, "key").select("a", F.col("doc_id").alias("b"))).where("a < b").distinct(), crowded


def pairs_by_rare_shingles(documents: DataFrame, members: DataFrame, size: int, similarity: int) -> DataFrame:
    """All pairs (a, b), a < b, from different components of ``members`` (doc_id, n, component) that may reach ``similarity`` percent.

    Every set is put in one order, the rarest shingles first. Two similar sets
    must then share a shingle so early that enough of both is left from there
    on: the larger set has it in its first fifth (for 80 percent), the smaller
    or equal one in its first ninth. Text that many documents have in common
    comes last and is only looked at where it makes up nearly all of a set.
    """
    texts = chosen(documents.select("doc_id", "text"), members)
    elements = F.arrow_udf(lambda sets: pa.array([np.frombuffer(s, np.int64) for s in sets.to_pylist()], pa.list_(pa.int64())), "array<bigint>")
    shingles = stored(texts.select("doc_id", F.explode(elements(shingle_set(F.col("text"), size))).alias("shingle")), "shingles")
    held_by = shingles.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    ordered = shingles.join(held_by, "shingle").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("common"))
    early = stored(
        ordered.join(members, "doc_id")
        .select("doc_id", "n", "component", F.size("common").alias("size"), F.posexplode("common").alias("place", "common"))
        .select("doc_id", "n", "component", F.col("common.shingle").alias("shingle"), (F.col("size") - F.col("place")).alias("left"))
        .where(100 * F.col("left") >= similarity * F.col("n")),
        "rare-shingles",
    )
    smaller = early.where((100 + similarity) * F.col("left") >= 2 * similarity * F.col("n"))
    side = lambda rows, end: rows.select("shingle", *(F.col(c).alias(f"{c}_{end}") for c in ("component", "doc_id", "n", "left")))
    bounds = lambda rows, end: rows.groupBy("shingle", F.col("component").alias(f"component_{end}")).agg(
        F.min("n").alias(f"least_{end}"), F.max("n").alias(f"most_{end}"), F.max("left").alias(f"most_left_{end}")
    )

    def enough(a: str, b: str, left_a: str, left_b: str) -> Column:
        return (100 + similarity) * F.least(left_a, left_b) >= similarity * (F.col(a) + F.col(b))

    return (
        bounds(smaller, "a").join(bounds(early, "b"), "shingle").where("component_a <> component_b")
        .where((F.col("least_a") <= F.col("most_b")) & (100 * F.col("most_a") >= similarity * F.col("least_b")))
        .where(enough("least_a", "least_b", "most_left_a", "most_left_b"))
        .join(side(smaller, "a"), ["shingle", "component_a"])
        .where((F.col("n_a") <= F.col("most_b")) & (100 * F.col("n_a") >= similarity * F.col("least_b")))
        .where(enough("n_a", "least_b", "left_a", "most_left_b"))
        .join(side(early, "b"), ["shingle", "component_b"])
        .where((F.col("n_a") <= F.col("n_b")) & (100 * F.col("n_a") >= similarity * F.col("n_b")))
        .where(enough("n_a", "n_b", "left_a", "left_b"))
        .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, size: int = 5, similarity: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their sets of ``size``-word shingles, A-Z
    lower-cased, share at least ``similarity`` percent; a component is named
    by its smallest doc_id. Equal sets count as one document until the end. A
    document without words is linked with nothing, and so is, in the end, a
    row whose doc_id is null.
    """
    sketches = stored(documents.select("doc_id", set_sketch(F.col("text"), size).alias("sketch")).select("doc_id", "sketch.*"), "sketches")
    classes = stored(
        sketches.where("n > 0 and doc_id is not null")
        .groupBy("low", "high", "n")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("registers").alias("registers")),
        "distinct-sets",
    )
    pairs, crowded = candidates(classes)
    placed = components(confirmed(pairs, classes, documents, size, similarity))
    members = stored(
        classes.join(crowded, "doc_id", "left_semi")
        .join(placed.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n", F.coalesce("component", "doc_id").alias("component")),
        "crowded-documents",
    )
    others = confirmed(pairs_by_rare_shingles(documents, members, size, similarity), classes, documents, size, similarity)
    placed = components(placed.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a <> b").union(others))
    named = classes.join(placed.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "low", "high", "n", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketches.join(named, ["low", "high", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_each(documents: DataFrame) -> DataFrame:
    """``documents`` without those that a document with a smaller doc_id stands for; rows without a doc_id stay."""
    extra = near_duplicates(documents).where("component_id < doc_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of four words."""
    groups = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
