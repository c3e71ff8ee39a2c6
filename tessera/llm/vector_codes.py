"""Compressing vectors to one byte per part.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook. The codebooks are learnt in rounds:
all parts are assigned to their nearest entries, and each entry moves to the
mean of its parts. Components are scaled to integers first, so that results
are exact and do not depend on how rows are spread over tasks.

The nearest entry is found in a geometric near-neighbour access tree: split
points keep the range of distances to the entries below every other split
point, so that one measured distance rules out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Greatest component whose squared distances still fit 64-bit integers.
GREATEST = 2.0**15
#: Relative margin that covers the rounding of square roots and sums.
ROUNDING = 1e-12


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


class EntryTree:
    """Finds the nearest of some integer points, the first of equally near ones.

    A node holds up to ``DEGREE`` split points far from each other; every other
    point belongs to the subtree of its nearest split point. ``low`` and
    ``high`` bound the distances from each split point to each subtree.
    """

    DEGREE = 4

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(points)) if members is None else members
        chosen, nearest = [], np.full(len(members), np.iinfo(np.int64).max)
        for _ in range(min(self.DEGREE, len(members))):
            at = int(np.argmax(nearest))
            chosen.append(at)
            nearest = np.minimum(nearest, _squared(points[members], points[members[at]]))
            nearest[chosen] = -1
        self.points, self.splits = points, members[chosen]
        distances = _squared(points[members][None], points[self.splits][:, None])
        below = distances.argmin(axis=0)
        below[chosen] = np.arange(len(chosen))
        roots = np.sqrt(distances)
        subtrees = [below == j for j in range(len(chosen))]
        self.low = np.array([[row[s].min() for s in subtrees] for row in roots]) * (1 - ROUNDING)
        self.high = np.array([[row[s].max() for s in subtrees] for row in roots]) * (1 + ROUNDING)
        rest = ~np.isin(np.arange(len(members)), chosen)
        self.children = [EntryTree(points, members[s & rest]) if (s & rest).any() else None for s in subtrees]

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point and its squared distance, for every row of ``queries``."""
        best, found = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), len(self.points))
        self._search(queries, np.arange(len(queries)), best, found)
        return found, best

    def _search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        possible = np.ones((len(self.splits), len(rows)), bool)
        for i, split in enumerate(self.splits):
            at = np.flatnonzero(possible[i])
            here = rows[at]
            squared = _squared(queries[here], self.points[split])
            closer = (squared < best[here]) | ((squared == best[here]) & (split < found[here]))
            best[here[closer]], found[here[closer]] = squared[closer], split
            distance, reach = np.sqrt(squared), np.sqrt(best[here]) * (1 + ROUNDING)
            for j in range(len(self.splits)):
                beyond = (distance * (1 - ROUNDING) - self.high[i, j] > reach) | (self.low[i, j] - distance * (1 + ROUNDING) > reach)
                possible[j, at[beyond]] = False
        for j, child in enumerate(self.children):
            if child is not None and possible[j].any():
                child._search(queries, rows[possible[j]], best, found)


def _parts(cells: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """Integer vectors of one width as (part, row, place)."""
    n, _, width = codebooks.shape
    return cells.flatten().to_numpy().astype(np.int64).reshape(len(cells), n, width).transpose(1, 0, 2)


def integer_vectors(vectors: DataFrame, vector: str, order: str, parts: int) -> DataFrame:
    """``vectors`` with ``cells``, the vector's components as integers, in place of ``vector``.

    Left out are vectors that are null, hold a component that is null, not
    finite or above ``GREATEST``, or cannot be cut into ``parts``, and those
    of another width than the first vector in ``order``.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= GREATEST, F.lit(False)))
    cells = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    whole = (F.size(vector) > 0) & (F.size(vector) % parts == 0)
    kept = stored(vectors.where(F.col(vector).isNotNull() & whole & usable).withColumn("cells", cells).drop(vector), "integer-vectors")
    first = kept.orderBy(F.col(order).asc_nulls_last(), "cells").select(F.size("cells")).first()
    return kept.where(F.size("cells") == first[0]) if first else kept


def learn_codebooks(kept: DataFrame, order: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, place) for the result of ``integer_vectors``.

    They start from the vectors that come first in ``order``. Each round reads
    all vectors; a task returns one sum per entry and place, whatever its size.
    """
    first = [r.cells for r in kept.where(F.col(order).isNotNull()).orderBy(order, "cells").limit(entries).select("cells").collect()]
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            trees, total = [EntryTree(c) for c in codebooks], np.zeros_like(codebooks)
            count = np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                for part, queries in enumerate(_parts(batch["cells"], codebooks)):
                    nearest, _ = trees[part].nearest(queries)
                    np.add.at(total[part], nearest, queries)
                    count[part] += np.bincount(nearest, minlength=codebooks.shape[1])
            place = np.arange(total.size)
            yield pa.RecordBatch.from_pydict({"place": place, "total": total.ravel(), "n": np.repeat(count.ravel(), total.shape[2])})

        summed = kept.select("cells").mapInArrow(sums, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
        total, n = np.array([row[1:] for row in sorted(summed.collect())]).T.reshape(2, *codebooks.shape)
        codebooks = np.where(n > 0, total // np.maximum(n, 1), codebooks)
    return codebooks


def encoded(cells: Column, codebooks: np.ndarray) -> Column:
    """Struct of ``codes``, one byte per part, and ``error``, the squared distances to the chosen entries summed."""

    @F.arrow_udf("struct<codes:binary,error:bigint>")
    def encode(column: pa.Array) -> pa.Array:
        found = [EntryTree(c).nearest(q) for c, q in zip(codebooks, _parts(column, codebooks))]
        codes = np.array([f[0] for f in found], np.uint8).T
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(f[1] for f in found))], ["codes", "error"])

    return encode(cells)


def decoded(codes: Column, codebooks: np.ndarray) -> Column:
    """The vector that ``codes`` stand for, in the scale of the input."""

    @F.arrow_udf("array<double>")
    def decode(column: pa.Array) -> pa.Array:
        each = np.arange(len(codebooks))
        vectors = [None if c is None else codebooks[each, np.frombuffer(c, np.uint8)].ravel() / SCALE for c in column.to_pylist()]
        return pa.array(vectors, pa.list_(pa.float64()))

    return decode(codes)


def compress(
    vectors: DataFrame, vector: str = "embedding", order: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with the struct ``code`` (see ``encoded``) in place of ``vector``, and the codebooks.

    ``integer_vectors`` says which rows are left out. Repeated rows are kept
    and count each time; a row whose ``order`` column is null gets a code but
    does not start a codebook. Fewer vectors than ``entries`` give smaller
    codebooks. ``vectors`` may have any other columns but ``cells`` and ``code``.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has 256 entries at most")
    kept = integer_vectors(vectors, vector, order, parts)
    codebooks = learn_codebooks(kept, order, parts, entries, rounds)
    return kept.withColumn("code", encoded(F.col("cells"), codebooks)).drop("cells"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the error summed over its label."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    codes = stored(codes.select("vec_id", "label", "code.*"), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
