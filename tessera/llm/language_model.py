"""Scoring documents with a hierarchical Pitman-Yor language model.

Words are drawn in restaurants, one for each preceding word. In a restaurant,
customers who eat the same word sit at one or more tables, and each table sends
a customer to the restaurant that all preceding words share, whose own parent
spreads over the vocabulary evenly. Seatings are sampled by Gibbs sweeps, and
probabilities are averaged over the later ones.

The model learns from counts of pairs (a word and the one before it), spread
over the cluster by word, so that no row grows with a pair's frequency. The
restaurant of a preceding word thus has customers in many parts. Before each
sweep its tables are summed where all parts send theirs, and each part gets
back the sums that it needs. Pairs with one customer have one table for good,
so that the sweeps exchange and keep the others only. For scoring, tokens
stream past the probabilities of their pairs; words that hold a large share of
all tokens have theirs in several tasks. They name a pair by as many bits of its
hash as tell the pairs of one part from each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import Latest
from tessera.llm.words import SPACED_LOWER, chunks, hash_words, mix, owners
from tessera.sources.tables import read_table

DISCOUNT, STRENGTH = 0.75, 5.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 5.0
SWEEPS, BURN_IN = 5, 2
CHUNK = 8 << 20
#: The end of a text is a token, and also what precedes the first word of a text.
END = np.uint64(1)
#: Counts are merged whenever so many pairs have come together.
PAIRS = 1 << 20
#: Contexts are summed in one task for each so many pairs, and in no more tasks than there are parts.
PAIRS_TO_SUM = 1 << 18
#: What a row holds, in the order in which a task needs them.
COUNTS, SEATS, SUMS_OF_CONTEXTS, TOKENS = range(4)
#: Arrays for one part of the words. ``number`` is the part that asked, the part that answers, the chunk of documents
#: that tokens belong to or, with counts, how many last bits the hashes of the part's pairs can spare. The documents'
#: ids come with the part that holds the end of every text.
ROWS = "part int, kind int, number bigint, types string, arrays array<binary>, sums array<double>, doc_ids array<bigint>"
#: Sums of some documents of a chunk: the documents' numbers, then the values of each sum.
CHUNK_SUMS = "chunk bigint, types string, arrays array<binary>, doc_ids array<bigint>"
#: Between tasks, logarithms are whole multiples of one part in so many. Their sums do not depend on the order.
FINE = 1 << 32
SUMS = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: one in ten, by the checksum of its id."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


class Pairs(NamedTuple):
    """Pairs of words and the ones before them, in order."""

    words: np.ndarray  # distinct words
    sizes: np.ndarray  # of each word: its pairs
    before: np.ndarray  # distinct preceding words
    context: np.ndarray  # of each pair: the place of its preceding word
    customers: np.ndarray  # of each pair

    @property
    def contexts(self) -> np.ndarray:
        """The preceding word of each pair."""
        return self.before[self.context]

    def hashes(self) -> np.ndarray:
        return pair_hashes(self.contexts, np.repeat(self.words, self.sizes))

    def word(self) -> np.ndarray:
        """The place in ``words`` of each pair's word."""
        return np.repeat(np.arange(len(self.words)), self.sizes)


def counted(words: np.ndarray, contexts: np.ndarray, customers: np.ndarray) -> Pairs:
    """Each pair of a word and the one before it once, with its customers."""
    distinct, word = np.unique(words, return_inverse=True)
    before, context = np.unique(contexts, return_inverse=True)
    pairs, pair = np.unique((word << 32) | context, return_inverse=True)
    sizes = np.bincount(pairs >> 32, minlength=len(distinct))
    return Pairs(distinct, sizes, before, pairs.astype(np.uint32), np.bincount(pair, customers).astype(np.int64))


def used(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places in order, and where each one is among them."""
    distinct, place = np.unique(places, return_inverse=True)
    return distinct, place.astype(np.uint32)


def spare_bits(hashes: np.ndarray) -> int:
    """How many last bits can go from all hashes without making different ones equal."""
    ordered = np.sort(hashes)
    return max(0, int(np.min(ordered[1:] ^ ordered[:-1], initial=np.uint64(2**64 - 1))).bit_length() - 1)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.uint32)


def _ranges(part: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Where each part is, given the part of every entry in order."""
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint32))
    for p in np.flatnonzero(np.diff(cuts)):
        yield int(p), slice(cuts[p], cuts[p + 1])


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, as the first bytes of all, then the second ones, and so on.

    Unsigned ones are hashes or places, which mostly ascend: their gaps take less room.
    """
    if values.dtype.kind == "u":
        values = np.diff(values, prepend=values.dtype.type(0))
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    kind = np.dtype(kind)
    size = int.from_bytes(data[:8], "little")
    columns = np.frombuffer(pa.decompress(memoryview(data)[8:], size, "zstd"), np.uint8).reshape(kind.itemsize, -1)
    values = np.ascontiguousarray(columns.T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if kind.kind == "u" else values


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _packed(part: int, kind: int, arrays: Iterable[np.ndarray], number: int | None = None, sums: list | None = None, doc_ids: list | None = None) -> pa.RecordBatch:
    arrays = list(arrays)
    columns = [
        pa.array([part], pa.int32()), pa.array([kind], pa.int32()), pa.array([number], pa.int64()),
        pa.array(["".join(a.dtype.char for a in arrays)]), pa.array([[_pack(a) for a in arrays]], pa.list_(pa.binary())),
        pa.array([sums], pa.list_(pa.float64())), pa.array([doc_ids], pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, _names(ROWS))


def _arrays(row: dict) -> list[np.ndarray]:
    return [_unpack(data, kind) for data, kind in zip(row["arrays"], row["types"])]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of batches, unpacked one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Of some texts at a time: doc_ids, then the word and the document of every token.

    Since every text ends with a token, the one before each token is its
    neighbour, and the last one of all stands before the first.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << 16):  # documents are numbered with 16 bits
            some = batch.slice(start, 1 << 16)
            ids, texts = some.column(0).to_pylist(), [t or b"" for t in some.column(1).cast(pa.binary()).to_pylist()]
            for low, high in chunks(texts, CHUNK):
                words, offsets = hash_words(texts[low:high], SPACED_LOWER)
                yield ids[low:high], np.insert(words, offsets[1:], END), owners(offsets + np.arange(high - low + 1))


def seat(customers: np.ndarray, attraction: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of groups of customers who come in one by one.

    With n customers at t tables, the next one opens a table with odds of
    ``attraction`` to n - t * discount. How many come until then is drawn at
    once, as a geometric number with a beta-distributed chance.
    """
    tables = np.minimum(customers, 1.0)
    seated = tables.copy()
    active = np.flatnonzero(customers > 1)
    while len(active):
        chance = random.beta(attraction[active], seated[active] - discount * tables[active])
        seated[active] += random.geometric(np.maximum(chance, 1e-12))
        active = active[seated[active] <= customers[active]]
        tables[active] += 1
        active = active[seated[active] < customers[active]]
    return tables.astype(np.int64)


class Totals(NamedTuple):
    """Sums over the whole corpus after a sweep: tables of all restaurants, those of the shared one, and distinct words."""

    tables: float
    root_tables: float
    words: float

    def even(self) -> float:
        """What the shared restaurant's parent gives to each word, one unseen word included."""
        return (ROOT_STRENGTH + ROOT_DISCOUNT * self.root_tables) / (self.words + 1)

    def shared(self, sent: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Probability of words in the shared restaurant, by their customers and tables there."""
        return (sent - ROOT_DISCOUNT * root + self.even()) / (ROOT_STRENGTH + self.tables)


class Seats(NamedTuple):
    """What the sweeps need of one part: its pairs with several customers, and how many others each word has."""

    sizes: np.ndarray  # of each word: pairs with several customers
    single: np.ndarray  # of each word: pairs with one customer
    contexts: np.ndarray  # distinct preceding words of the former pairs
    around: np.ndarray  # of each context: tables in its restaurant, as last summed
    change: np.ndarray  # of each context: tables that this part has added since
    context: np.ndarray  # of each pair: the place of its context
    customers: np.ndarray  # of each pair

    def sent(self, tables: np.ndarray) -> np.ndarray:
        """Customers of each word in the shared restaurant."""
        return self.single + np.bincount(self.word(), tables, len(self.sizes)).astype(np.int64)

    def word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def sweep(self, tables: np.ndarray, root: np.ndarray, total: Totals, random: np.random.Generator) -> tuple[Seats, np.ndarray, np.ndarray]:
        """Seat all customers anew, given the seating before."""
        attraction = (STRENGTH + DISCOUNT * self.around)[self.context] * total.shared(self.sent(tables), root)[self.word()]
        new = seat(self.customers, attraction, DISCOUNT, random)
        change = np.bincount(self.context, new - tables, len(self.contexts)).astype(np.int64)
        root = seat(self.sent(new), np.full(len(root), total.even()), ROOT_DISCOUNT, random)
        return self._replace(change=change), new, root


def count_pairs(documents: DataFrame, parts: int) -> DataFrame:
    """One row for each of ``parts`` ranges of words with their pairs and customers in the training documents.

    Pairs that only other documents have are there without customers. The
    row's sums are its customers, its pairs and its words with customers, and all
    its pairs.
    """

    def count(batches):
        for ids, words, document in _tokens(batches):
            trained = np.array([not held_out(i) for i in ids])
            yield from split(counted(words, np.roll(words, 1), trained[document]))

    def split(pairs: Pairs):
        first = np.append(0, np.cumsum(pairs.sizes))
        for part, some in _ranges(_part(pairs.words, parts), parts):
            inner = slice(first[some.start], first[some.stop])
            before, context = used(pairs.context[inner])
            yield _packed(part, COUNTS, (pairs.words[some], pairs.sizes[some], pairs.before[before], context, pairs.customers[inner]))

    def merged(held: list[Pairs]) -> Pairs:
        words = np.concatenate([np.repeat(p.words, p.sizes) for p in held])
        return counted(words, *(np.concatenate([getattr(p, c) for p in held]) for c in ("contexts", "customers")))

    def merge(batches):
        for part, rows in groupby(_rows(batches), itemgetter("part")):
            held, limit = [], PAIRS
            for row in rows:
                held.append(Pairs(*_arrays(row)))
                if sum(len(p.context) for p in held) > limit:
                    held = [merged(held)]
                    limit = 2 * len(held[0].context) + PAIRS
            pairs = merged(held)
            trained = pairs.customers > 0
            sums = [pairs.customers.sum(), trained.sum(), len(np.unique(pairs.word()[trained])), len(trained)]
            yield _packed(part, COUNTS, pairs, spare_bits(pairs.hashes()), sums)

    return _gathered(documents.mapInArrow(count, ROWS), parts).mapInArrow(merge, ROWS)


def _gathered(rows: DataFrame, parts: int) -> DataFrame:
    """Each part's rows in one task, in order."""
    return rows.repartitionById(parts, "part").sortWithinPartitions("part", "kind", "number")


def _asked(part: int | None, contexts: np.ndarray, values: list[np.ndarray], adders: int) -> Iterator[pa.RecordBatch]:
    """What a part has to add to the sums of ``contexts``, which are in order; without ``part`` it needs no answer."""
    for adder, some in _ranges(_part(contexts, adders), adders):
        yield _packed(adder, SUMS_OF_CONTEXTS, (contexts[some], *(v[some] for v in values)), part)


def _summed(asked: DataFrame, adders: int) -> DataFrame:
    """Sums of each context over all parts, from ``adders`` tasks, sent to every part that asked, in the order of its contexts."""

    def add(batches):
        for part, rows in groupby(_rows(batches), itemgetter("part")):
            askers, asked = zip(*((row["number"], _arrays(row)) for row in rows))
            contexts, *values = (np.concatenate(arrays) for arrays in zip(*asked))
            distinct, place = np.unique(contexts, return_inverse=True)
            sums = [np.bincount(place, v, len(distinct)).astype(np.int64) for v in values]
            ends = np.cumsum([len(arrays[0]) for arrays in asked])
            for asker, end, arrays in zip(askers, ends, asked):
                if asker is not None:
                    some = place[end - len(arrays[0]) : end]
                    yield _packed(asker, SUMS_OF_CONTEXTS, [s[some] for s in sums], part)

    return _gathered(asked, adders).mapInArrow(add, ROWS)


def _answer(rows: Iterable[dict]) -> list[np.ndarray]:
    """The sums that all parts have sent for the contexts of one."""
    return [np.concatenate(arrays) for arrays in zip(*map(_arrays, rows))]


def _total(rows: DataFrame) -> list[float]:
    """Sums of the rows' sums."""
    return [s or 0.0 for s in rows.agg(*(F.sum(F.col("sums")[i]) for i in range(4))).first()]


def learn(counts: DataFrame, parts: int) -> tuple[DataFrame, list[Totals]]:
    """What the probabilities of each part's pairs follow from, for ``Chances``, and the totals after the later sweeps."""

    _, pairs, words, all_pairs = _total(counts)
    adders = min(parts, 1 + int(all_pairs) // PAIRS_TO_SUM)

    def start(batches):
        for row in _rows(batches):
            pairs = Pairs(*_arrays(row))
            several, word, n_words = pairs.customers > 1, pairs.word(), len(pairs.words)
            sizes, single = (np.bincount(word[which], minlength=n_words) for which in (several, pairs.customers == 1))
            before, context = used(pairs.context[several])
            none = np.zeros(len(before), np.int64)
            seats = Seats(sizes, single, pairs.before[before], none, none, context, pairs.customers[several])
            yield _packed(row["part"], SEATS, (*seats, np.ones(len(context), np.int64), np.minimum(sizes + single, 1)))

    def first_tables(batches):
        for row in _rows(batches):
            pairs = Pairs(*_arrays(row))
            tables, several = (np.bincount(pairs.context[pairs.customers > n], minlength=len(pairs.before)) for n in (0, 1))
            yield from _asked(None, pairs.before[tables > 0], [tables[tables > 0]], adders)
            contexts = pairs.before[several > 0]
            yield from _asked(row["part"], contexts, [np.zeros(len(contexts), np.int64)], adders)

    def changes(batches):
        for row in _rows(batches):
            seats = Seats(*_arrays(row)[: len(Seats._fields)])
            yield from _asked(row["part"], seats.contexts, [seats.change], adders)

    def sweep(number: int, total: Totals):
        def seat_all(batches):
            for part, (row, *sums) in groupby(_rows(batches), itemgetter("part")):
                arrays = _arrays(row)
                seats, seatings = Seats(*arrays[: len(Seats._fields)]), arrays[len(Seats._fields) :]
                if sums:
                    seats = seats._replace(around=seats.around + _answer(sums)[0])
                seats, tables, root = seats.sweep(*seatings[-2:], total, np.random.default_rng([part, number]))
                kept = seatings if number > BURN_IN + 1 else []
                yield _packed(part, SEATS, (*seats, *kept, tables, root), sums=[seats.sent(tables).sum(), root.sum(), 0, 0])

        return seat_all

    def all_contexts(batches):
        for row in _rows(batches):
            pairs = Pairs(*_arrays(row))
            customers, tables = (np.bincount(pairs.context, v, len(pairs.before)).astype(np.int64) for v in (pairs.customers, pairs.customers > 0))
            yield from _asked(row["part"], pairs.before, [customers, tables] + [np.zeros_like(tables)] * (SWEEPS - BURN_IN), adders)

    def further_tables(batches):
        for row in _rows(batches):
            arrays = _arrays(row)
            seats, seatings = Seats(*arrays[: len(Seats._fields)]), arrays[len(Seats._fields) :]
            further = [np.bincount(seats.context, tables - 1, len(seats.contexts)).astype(np.int64) for tables in seatings[::2]]
            yield from _asked(None, seats.contexts, [np.zeros_like(seats.change)] * 2 + further, adders)

    totals = [Totals(pairs, words, words)]
    seats, asked = counts.mapInArrow(start, ROWS), counts.mapInArrow(first_tables, ROWS)
    latest = Latest("seats")
    for number in range(1, SWEEPS + 1):
        rows = _gathered(seats.union(_summed(asked, adders)), parts)
        seats = latest.store(rows.mapInArrow(sweep(number, totals[-1]), ROWS))
        asked = seats.mapInArrow(changes, ROWS)
        totals.append(Totals(*_total(seats)[:2], words))
    asked = counts.mapInArrow(all_contexts, ROWS).union(seats.mapInArrow(further_tables, ROWS))
    return counts.union(seats).union(_summed(asked, adders)), totals[BURN_IN + 1 :]


class Chances:
    """Probabilities of the pairs of one part, averaged over the later sweeps."""

    def __init__(self, rows: list[dict], totals: list[Totals]):
        self.pairs = pairs = Pairs(*_arrays(rows[0]))
        word, n_words = pairs.word(), len(pairs.words)
        seatings = _arrays(rows[1])[len(Seats._fields) :]
        customers, first, *further = _answer(rows[2:])
        self.after = np.zeros(len(word))
        for total, more, tables, root in zip(totals, further, seatings[::2], seatings[1::2]):
            own = np.minimum(pairs.customers, 1)
            own[pairs.customers > 1] = tables
            share = total.shared(np.bincount(word, own, n_words), root)
            new_table = STRENGTH + DISCOUNT * (first + more)
            self.after += (pairs.customers - DISCOUNT * own + new_table[pairs.context] * share[word]) / len(totals)
        self.after /= (STRENGTH + customers)[pairs.context]
        #: Of each pair: how often its word occurs.
        self.count = np.bincount(word, pairs.customers, n_words)[word]


def pair_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(contexts) + words)


def score_documents(documents: DataFrame) -> DataFrame:
    """Scores of ``documents`` (doc_id, text): doc_id, n_tokens, n_known, base_score, score and train_tokens.

    Scores are base-10 logarithms of the probability of a text, its end
    included: ``score`` of the model, ``base_score`` of smoothed word counts.
    Nine of ten documents train the model. A null text counts as empty, and
    rows with the same doc_id as one document.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    counts = Latest("word-counts").store(count_pairs(documents, parts))
    learnt, totals = learn(counts, parts)
    n, vocabulary = _total(counts)[0], totals[0].words

    # A part with more than twice the mean share of tokens is scored by several tasks: all parts by 1.5 * parts at most.
    tasks, spare = np.ones(parts, np.int64), np.zeros(parts, np.uint64)
    for part, bits, customers in counts.select("part", "number", F.col("sums")[0]).collect():
        spare[part] = bits
        tasks[part] = max(1, np.ceil(customers * parts / (2 * max(n, 1))))
    first = np.append(0, np.cumsum(tasks))

    def split(batches):
        chunk = TaskContext.get().partitionId() << 32
        for ids, words, document in _tokens(batches):
            chunk += 1
            part = _part(words, parts)
            hashes = pair_hashes(np.roll(words, 1), words) >> spare[part]
            order = np.argsort(hashes)
            order = order[np.argsort(part[order], kind="stable")]
            for p, some in _ranges(part[order], parts):
                ordered = hashes[order[some]]
                starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
                task = first[p] + (chunk + (chunk >> 32)) % tasks[p]
                tokens = ordered[starts], np.diff(starts, append=len(ordered)), document[order[some]]
                yield _packed(int(task), TOKENS, tokens, chunk, doc_ids=ids if p == _part(END, parts) else None)

    def score(batches):
        for _, rows in groupby(_rows(batches), itemgetter("part")):
            known, hashes = [], None
            for row in rows:
                if row["kind"] != TOKENS:
                    known.append(row)
                    continue
                if hashes is None:
                    chances, bits, known = Chances(known, totals), np.uint64(known[0]["number"]), []
                    hashes = chances.pairs.hashes() >> bits
                    order = np.argsort(hashes)
                    hashes, count, model = hashes[order], chances.count[order], np.log10(chances.after[order])
                    base = np.log10((count + 0.1) / (n + 0.1 * (vocabulary + 1)))
                pairs, sizes, document = _arrays(row)
                pair = np.repeat(np.searchsorted(hashes, pairs), sizes)
                sums = [np.bincount(document, v) for v in (None, count[pair] > 0, base[pair], model[pair])]
                present = np.flatnonzero(sums[0])
                arrays = [present.astype(np.uint32), *(np.rint(v[present] * scale).astype(np.int64) for v, scale in zip(sums, (1, 1, FINE, FINE)))]
                columns = [
                    pa.array([row["number"]], pa.int64()), pa.array(["".join(a.dtype.char for a in arrays)]),
                    pa.array([[_pack(a) for a in arrays]], pa.list_(pa.binary())), pa.array([row["doc_ids"]], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, _names(CHUNK_SUMS))

    def add(batches):
        for _, rows in groupby(_rows(batches), itemgetter("chunk")):
            sums, ids = np.zeros((4, 1 << 16), np.int64), []
            for row in rows:
                documents, *values = _arrays(row)
                sums[:, documents] += values
                ids = row["doc_ids"] or ids
            sums = sums[:, : len(ids)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, (*sums[:2], *(sums[2:] / FINE)))], _names(SUMS))

    copies = documents.sparkSession.createDataFrame([(p, t) for p in range(parts) for t in range(int(first[p]), int(first[p + 1]))], "part int, task int")
    learnt = learnt.join(F.broadcast(copies), "part").select(F.col("task").alias("part"), *_names(ROWS)[1:])
    rows = _gathered(learnt.union(documents.mapInArrow(split, ROWS)), int(first[-1]))
    chunk_sums = rows.mapInArrow(score, CHUNK_SUMS).repartition("chunk").sortWithinPartitions("chunk")
    sums = chunk_sums.mapInArrow(add, SUMS).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return sums.withColumn("train_tokens", F.lit(int(n)).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under the language model, with that of plain word counts."""
    scores = score_documents(read_table(spark, data_dir, "documents"))
    kept = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0
    return scores.select("doc_id", F.coalesce(kept, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
