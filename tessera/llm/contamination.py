"""Finding benchmark items in training documents with a positional index.

Documents are indexed in shards: each row of the index holds the posting lists
of some megabytes of text, every term with the places where it stands. Phrases
are looked up as search engines do it, by intersecting posting lists from the
rarest term on, each shifted by the term's place in the phrase. Shards are
independent, so a passage that a third of all documents hold spreads over them
like any other text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.words import ALPHANUMERIC_LOWER, chunks, hash_words, owners
from tessera.sources.tables import read_table

WINDOW = 13
SHARD_BYTES = 1 << 19
#: Characters of benchmark text that are looked up at a time, which bounds what is sent to every task.
BLOCK_CHARS = 4_000_000
#: Places of rarest terms that are followed up at a time.
PLACES_AT_ONCE = 500_000
#: Rarest terms of an item, most of which must stand close together for a proximity match, and how close beyond its length.
NEAR_TERMS, NEAR_SLACK = 6, 20
INDEX = "terms binary, counts binary, places binary, doc_ids array<bigint>, n_words array<int>"
MATCHES = "array<struct<doc_id:bigint,n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>,near:array<string>>>"


def _index_texts(ids: list, texts: list[bytes]) -> dict:
    words, offsets = hash_words(texts, ALPHANUMERIC_LOWER)
    order = np.argsort(words, kind="stable")
    terms, counts = np.unique(words[order], return_counts=True)
    places = order + owners(offsets)[order] * WINDOW  # no phrase runs from one document into the next
    return {
        "terms": terms.tobytes(),
        "counts": counts.astype(np.int32).tobytes(),
        "places": places.astype(np.int32).tobytes(),
        "doc_ids": ids,
        "n_words": np.diff(offsets).astype(np.int32),
    }


def build_index(documents: DataFrame) -> DataFrame:
    """Positional index of ``documents`` (doc_id, text), one row per shard.

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII
    characters. Every row of ``documents`` is listed, also one without words.
    """

    def index(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for low, high in chunks(texts, SHARD_BYTES):
                row = _index_texts(ids[low:high], texts[low:high])
                kinds = [pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


class Shard:
    """Posting lists of one index row."""

    def __init__(self, terms: bytes, counts: bytes, places: bytes, n_words: np.ndarray):
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.int32)
        self.first = np.cumsum(self.counts) - self.counts
        self.places = np.frombuffer(places, np.int32)
        self.postings = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) + self.places
        self.begins = np.cumsum(n_words + WINDOW) - n_words - WINDOW

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Numbers of terms, -1 for those that the shard lacks."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def _rarest_first(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of each row's terms by frequency, and the places of each row's rarest term with the row's number."""
        order = np.argsort(self.counts[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), order[:, 0]]
        row = np.repeat(np.arange(len(terms)), self.counts[rarest])
        within = np.arange(len(row)) - np.repeat(np.cumsum(self.counts[rarest]) - self.counts[rarest], self.counts[rarest])
        return order, row, self.places[self.first[rarest][row] + within]

    def phrases(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of every exact occurrence; ``phrases`` has one phrase of word hashes per row."""
        terms = self.look_up(phrases)
        known = np.flatnonzero((terms >= 0).all(axis=1))
        if not len(known):
            return known, known
        followed = np.cumsum(self.counts[terms[known]].min(axis=1)) // PLACES_AT_ONCE
        parts = np.split(known, np.flatnonzero(np.diff(followed)) + 1)
        found = [self._occurrences(terms[part]) for part in parts]
        return np.concatenate([part[row] for part, (row, _) in zip(parts, found)]), np.concatenate([start for _, start in found])

    def _occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``phrases``, for rows of term numbers."""
        order, row, place = self._rarest_first(terms)
        start = place - order[row, 0]
        for rank in range(1, terms.shape[1]):
            wanted = (terms[row, order[row, rank]] << 32) + start + order[row, rank]
            at = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            found = (self.postings[at] == wanted) & (start >= 0)
            row, start = row[found], start[found]
        return row, start

    def together(self, groups: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(group, place) where more than half of a row of ``groups`` stand within ``reach`` words of one of them.

        So many always include one of the first half, whose places are tried.
        """
        terms, size = self.look_up(groups), groups.shape[1]
        needed = size // 2 + 1
        groups_found, places_found = [], []
        for anchor in range(size - needed + 1):
            known = np.flatnonzero(((terms >= 0).sum(axis=1) >= needed) & (terms[:, anchor] >= 0))
            if not len(known):
                continue
            _, row, place = self._rarest_first(terms[known, anchor][:, None])
            row, owner, near = known[row], self.document(place), np.ones(len(place), int)
            for other in set(range(size)) - {anchor}:
                term, far = terms[row, other] << 32, reach[row]  # a term that the shard lacks is below all postings
                lowest = np.maximum(place - far, self.begins[owner])
                at = np.minimum(np.searchsorted(self.postings, term + lowest), len(self.postings) - 1)
                last = np.minimum(place + far, np.append(self.begins, 1 << 31)[owner + 1] - 1)
                near += (self.postings[at] >= term + lowest) & (self.postings[at] <= term + last)
            groups_found.append(row[near >= needed])
            places_found.append(place[near >= needed])
        none = np.empty(0, np.int64)
        return np.concatenate([none, *groups_found]), np.concatenate([none, *places_found])

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, side="right") - 1


class Items:
    """Benchmark items ready to be looked up: their words, and the rare ones among them."""

    def __init__(self, rows: list):
        self.ids = [r.item_id for r in rows]
        self.words, self.offsets = hash_words([(r.text or "").encode() for r in rows], ALPHANUMERIC_LOWER)
        self.rare = [r.rare for r in rows]


def _search(shard: Shard, n_words: np.ndarray, wanted: Items) -> tuple[list, list, list]:
    """Per document of a shard: spans of words in phrases of the items, items found exactly, items found nearby."""
    words, offsets, ids = wanted.words, wanted.offsets, wanted.ids
    lengths = np.diff(offsets)
    spans, items, near = ([set() for _ in n_words] for _ in range(3))
    for size in np.unique(np.minimum(lengths[lengths > 0], WINDOW)):
        chosen = np.flatnonzero(np.minimum(lengths, WINDOW) == size)
        item = np.repeat(chosen, lengths[chosen] - size + 1)
        starts = np.concatenate([np.arange(offsets[i], offsets[i + 1] - size + 1) for i in chosen])
        phrase, place = shard.phrases(words[starts[:, None] + np.arange(size)])
        document = shard.document(place)
        for d, p, i in zip(document.tolist(), (place - shard.begins[document]).tolist(), item[phrase].tolist()):
            spans[d].add((p, p + int(size)))
            items[d].add(ids[i])
    n_rare = np.array([len(r) for r in wanted.rare]) * (lengths >= NEAR_TERMS)
    for size in np.unique(n_rare[n_rare > 0]):
        chosen = np.flatnonzero(n_rare == size)
        group, place = shard.together(np.array([wanted.rare[i] for i in chosen], np.int64).view(np.uint64), lengths[chosen] + NEAR_SLACK)
        for d, i in zip(shard.document(place).tolist(), chosen[group].tolist()):
            near[d].add(ids[i])
    return spans, items, near


def matches(wanted: Items) -> Column:
    """For a row of the index, what ``wanted`` has in common with each of its documents."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    names = pa.list_(pa.string())
    kind = pa.struct([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", names), ("near", names)])

    @F.arrow_udf(MATCHES)
    def found(terms: pa.Array, counts: pa.Array, places: pa.Array, doc_ids: pa.Array, n_words: pa.Array) -> pa.Array:
        shards = [pa.array([], pa.list_(kind))]
        for *lists, ids, sizes in zip(terms, counts, places, doc_ids, n_words):
            sizes = sizes.values.to_numpy().astype(np.int64)
            each = _search(Shard(*(x.as_buffer() for x in lists), sizes), sizes, wanted)
            shards.append(pa.array([[
                {"doc_id": a, "n_words": b, "spans": [{"start": s, "end": e} for s, e in sorted(w)], "items": sorted(y), "near": sorted(z - y)}
                for a, b, w, y, z in zip(ids.as_py(), sizes.tolist(), *each)
            ]], pa.list_(kind)))
        return pa.concat_arrays(shards)

    return found(*(c.split()[0] for c in INDEX.split(", ")))


def _covered_words(spans: Column) -> Column:
    """Number of words in at least one of the sorted spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    add = lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"), (s["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("total")
    )
    return F.aggregate(spans, start, add, lambda s: s["total"])


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(hash_words([t or b""], ALPHANUMERIC_LOWER)[0]).view(np.int64) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int64()))


def _term_counts(terms: pa.Array, counts: pa.Array) -> pa.Array:
    """The terms of index rows with their numbers of places."""
    terms, counts = (c.to_pylist() for c in (terms, counts))
    offsets = np.cumsum([0, *(len(t) // 8 for t in terms)])
    pairs = [pa.array(np.frombuffer(b"".join(c), k)) for c, k in ((terms, np.int64), (counts, np.int32))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(pairs, ["term", "count"]))


def with_rare_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """``items`` (item_id, text) with ``rare``: the words of each that are rarest in the whole index, also those it lacks."""
    words = items.select("item_id", "text", F.explode(F.arrow_udf(_distinct_words, "array<bigint>")("text")).alias("term"))
    listed = index.select(F.explode(F.arrow_udf(_term_counts, "array<struct<term:bigint,count:int>>")("terms", "counts")).alias("t")).select("t.*")
    counts = listed.join(words.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("count").alias("count"))
    ranked = F.array_sort(F.collect_set(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term")))
    rare = words.join(counts, "term", "left").groupBy("item_id", "text").agg(F.slice(ranked, 1, NEAR_TERMS)["term"].alias("rare"))
    return items.join(rare, ["item_id", "text"], "left").withColumn("rare", F.coalesce("rare", F.array().cast("array<bigint>")))


def find_items(index: DataFrame, items: DataFrame) -> DataFrame:
    """Occurrences of ``items`` (item_id, text) in indexed documents, one row per document.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window),
    items (those with such windows) and near (those most of whose rarest words
    stand close together, but without an exact window). A window is 13 consecutive
    words of an item; a shorter item is one window, one without words none.
    Items are searched in blocks of bounded size, each sent to all tasks, so
    that their number is not limited.
    """
    sized = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    blocks = 1 + (sized.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    rare = stored(with_rare_terms(index, sized).withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "items")
    shards = index.withColumn("shard", F.monotonically_increasing_id())
    found = reduce(DataFrame.union, (
        shards.select("shard", F.posexplode(matches(Items(rare.where(F.col("block") == block).collect()))).alias("place", "m")) for block in range(blocks)
    ))
    merged = found.groupBy("shard", "place").agg(
        F.any_value("m.doc_id").alias("doc_id"),
        F.any_value("m.n_words").alias("n_words"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"m.{c}")))).alias(c) for c in ("spans", "items", "near")),
    )
    return merged.select("doc_id", "n_words", _covered_words(F.col("spans")).alias("n_hit"), "items", "near")


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """Whether at least a twentieth of a document's words belong to benchmark windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold benchmark text; rows without a doc_id stay."""
    bad = find_items(stored(build_index(documents), "postings"), items).where(contaminated()).select("doc_id").distinct()
    return documents.join(bad, "doc_id", "left_anti").select(*documents.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    index = stored(build_index(read_table(spark, data_dir, "documents")), "postings")
    found = find_items(index, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.size("near").cast("long").alias("n_near_items"),
    )
