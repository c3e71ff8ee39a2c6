"""Encoding text as SentencePiece ids and back, by shortest paths.

A model is compiled into a weighted transducer: the normaliser, which writes
spaces as a mark and puts one in front; an arc for every piece; and arcs that
spell characters without a piece as bytes. Composing it with a text gives a
lattice of all ways to cut it. The weights are those of a byte-pair model:
nothing where two neighbouring pieces would survive its merges, infinite where
they would be cut otherwise. One path of finite weight remains, the model's own
segmentation, and the best arc into each position finds it. Arrays hold the
lattices of many words, which advance together by one character at a time.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tessera.sources.tables import read_table

SPACE = "▁"
#: Bytes of text that are encoded at a time.
TEXT_BYTES = 1 << 20
#: A task remembers how up to 2 to this power pairs of pieces were judged, and how this many pieces grow.
PAIR_BITS, REMEMBERED = 20, 50_000
#: Ids, characters and endings of pieces fit this many bits, so that a pair of them makes one key.
BITS = 21
_SPREAD = np.int64(0x1E3779B97F4A7C15)


class Model(NamedTuple):
    """What the transducer needs of a model file."""

    pieces: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spelled: list[bytes]
    prefix: bool
    digest: str


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_model(path: str) -> Model:
    """Read a byte-pair model with byte fallback and without character replacements."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        data = file.read()
    proto.ParseFromString(data)
    normal = proto.normalizer_spec
    if proto.trainer_spec.model_type != 2 or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
        raise ValueError("only byte-pair models that keep all characters are supported")
    kinds = proto.SentencePiece
    pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("pieces that run over several words are not supported")
    byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte fallback")
    spelled = [p.piece.replace(SPACE, " ").encode() if p.piece in pieces else b"" for p in proto.pieces]
    for byte, i in enumerate(byte_ids):
        spelled[i] = bytes([byte])
    return Model(pieces, {p: proto.pieces[i].score for p, i in pieces.items()}, byte_ids, spelled, normal.add_dummy_prefix, hashlib.sha256(data).hexdigest())


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """A place for each key in a table of 2 to the power ``bits`` entries."""
    return keys * _SPREAD >> (63 - bits) & (1 << bits) - 1


class Index:
    """Finds many keys of a list at once. A key stands at its place in a table, or at the next free one."""

    def __init__(self, keys: np.ndarray):
        self.bits = len(keys).bit_length() + 2
        self.keys, self.at = np.full((2, 1 << self.bits), -1)
        left, places = np.arange(len(keys)), _places(keys, self.bits)
        while len(left):
            free = self.keys[places] < 0
            self.keys[places[free]] = keys[left[free]]
            stored = self.keys[places] == keys[left]
            self.at[places[stored]] = left[stored]
            left, places = left[~stored], places[~stored] + 1 & len(self.keys) - 1

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ``wanted`` keys stand in the list, and which of them do."""
        places = _places(wanted, self.bits)
        found = self.keys[places]
        others = np.flatnonzero((found != wanted) & (found >= 0))
        while len(others):
            places[others] = places[others] + 1 & len(self.keys) - 1
            found[others] = self.keys[places[others]]
            others = others[(found[others] != wanted[others]) & (found[others] >= 0)]
        return self.at[places], found == wanted


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Lattice:
    """Best paths of words through the transducer.

    Pieces go by their ids. A character without a piece has the id ``unknown``
    plus its code point, and ``begin`` is what stands before a word.
    """

    def __init__(self, model: Model):
        self.model, self.grown, ids = model, {}, model.pieces
        self.unknown = len(model.spelled)
        self.begin = self.unknown + 0x110000
        self.names = {i: piece for piece, i in ids.items()}
        self.byte_ids = np.array(model.byte_ids, np.int32)
        #: The id of each character, by code point.
        self.single = np.arange(self.unknown, self.begin, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        #: The length of each piece and the next shorter piece that it ends with, -1 for single characters.
        self.size, self.shorter = np.ones(self.begin, np.int32), np.full(self.begin, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) > 1:
                self.size[i] = len(piece)
                self.shorter[i] = next((ids[e] for k in range(1, len(piece) - 1) if (e := piece[k:]) in ids), self.single[ord(piece[-1])])
        #: Pairs of characters in pieces. No piece runs over any other pair.
        self.neighbours = Index(np.array(list({ord(a) << BITS | ord(b) for piece in ids for a, b in zip(piece, piece[1:])})))
        #: Steps from an ending of pieces to the one with a character more in front, and the piece that this one is, if any.
        endings = {e: i for i, e in enumerate({piece[k:] for piece in ids for k in range(len(piece) - 1)}, 0x110000)}
        self.steps = Index(np.array([endings.get(e[1:], ord(e[-1])) << BITS | ord(e[0]) for e in endings]))
        self.whole = np.array([ids.get(e, -1) for e in endings])
        #: Pairs of pieces judged before, each where its key is hashed to; the last bit tells whether their weight is 0.
        self.judged = np.full(1 << PAIR_BITS, -1)

    @classmethod
    def of(cls, model: Model) -> Lattice:
        """The lattice that this worker process has used before, if it is of the same model."""
        if getattr(cls, "kept", None) is None or cls.kept.model.digest != model.digest:
            cls.kept = cls(model)
        return cls.kept

    def _growth(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last part of ``piece`` grow while it is merged, best score first and then from the left.

        Two lists of (part, score of the merge that replaces it). None if the
        merges do not restore the piece or their scores rise on the way.
        """
        parts, scores = list(piece), self.model.scores
        joined = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
        first, last, before = [], [], float("inf")
        while len(parts) > 1:
            best = max((s for s in joined if s is not None), default=None)
            if best is None or best > before:
                return None
            i, before = joined.index(best), best
            if i == 0:
                first.append((parts[0], best))
            if i == len(joined) - 1:
                last.append((parts[-1], best))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = scores.get(parts[i - 1] + parts[i])
            if i < len(joined):
                joined[i] = scores.get(parts[i] + parts[i + 1])
        never = float("-inf")
        return [*first, (piece, never)], [*last, (piece, never)]

    def _weight(self, left: str, right: str) -> float:
        """Weight of ``right`` after ``left``: 0 if the merges keep them apart and whole, else infinite.

        They stay apart if, whenever the last part of ``left`` and the first of
        ``right`` could be merged, one of them is replaced earlier.
        """
        if len(self.grown) > REMEMBERED:
            self.grown.clear()
        for piece in (left, right):
            if piece not in self.grown:
                self.grown[piece] = self._growth(piece)
        weight = float("inf")
        if not left:
            weight = 0.0 if self.grown[right] else weight
        elif self.grown[left] and self.grown[right]:
            ends, starts, scores, i, j = self.grown[left][1], self.grown[right][0], self.model.scores, 0, 0
            while True:
                (end, end_until), (start, start_until) = ends[i], starts[j]
                across = scores.get(end + start)
                if across is not None and across > end_until and across >= start_until:
                    break
                if i == len(ends) - 1 and j == len(starts) - 1:
                    weight = 0.0
                    break
                if end_until >= start_until:
                    i += 1
                else:
                    j += 1
        return weight

    def _name(self, piece: int) -> str:
        return self.names[piece] if piece < self.unknown else chr(piece - self.unknown) if piece < self.begin else ""

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pieces of ``right`` have weight 0 after those of ``left``."""
        keys = left.astype(np.int64) << BITS | right
        places = _places(keys, PAIR_BITS)
        found = self.judged[places]
        new = np.flatnonzero(found >> 1 != keys)
        if len(new):
            pairs, number = np.unique(keys[new], return_inverse=True)
            names = ((self._name(k >> BITS), self._name(k & (1 << BITS) - 1)) for k in pairs.tolist())
            found[new] = (pairs << 1 | np.array([self._weight(*pair) == 0 for pair in names]))[number]
            self.judged[places[new]] = found[new]
        return found & 1 == 1

    def _longest(self, text: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The longest piece, or character without one, that ends at each place and has room in the characters ``before``."""
        longest, at, length = self.single[text], np.flatnonzero(before), 1
        ending = text[at]
        while len(at):
            step, known = self.steps.find(ending << BITS | text[at - length])
            at, step = at[known], step[known]
            piece = self.whole[step]
            longest[at[piece >= 0]] = piece[piece >= 0]
            length += 1
            more = before[at] >= length
            at, ending = at[more], step[more] + 0x110000
        return longest

    def _last(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The piece, or character without one, on the best arc that ends at each place of ``text``.

        That is the longest one of weight 0 after the best arc that ends where
        it starts. ``starts`` and ``sizes`` give the parts that no piece leaves.
        """
        last = self._longest(text, _ranges(np.zeros_like(sizes), sizes))
        starts = starts[np.argsort(-sizes, kind="stable")]
        longer = len(sizes) - np.cumsum(np.bincount(sizes))
        for done, n in enumerate(longer[:-1].tolist()):
            at = starts[:n] + done
            while len(at):
                piece = last[at]
                size = self.size[piece]
                at = at[~self._joined(np.where(size > done, self.begin, last[at - size]), piece)]
                last[at] = self.shorter[last[at]]
                if len(at) and last[at].min() < 0:
                    raise ValueError("no path through a word")
        return last

    def compose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids on the best paths of ``words``, one word after the other, and how many each word has."""
        text = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.int32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        cut = np.ones(len(text), bool)
        cut[1:] = ~self.neighbours.find(text[:-1] << BITS | text[1:])[1]
        cut[ends - lengths] = True
        starts = np.flatnonzero(cut)
        last = self._last(text, starts, np.diff(starts, append=len(text)))
        used, at, first = np.zeros(len(text), bool), ends - 1, ends - lengths
        while len(at):
            used[at] = True
            at = at - self.size[last[at]]
            at, first = at[at >= first], first[at >= first]
        path = np.flatnonzero(used)
        ids, sizes = self._with_bytes(last[path])
        return ids, np.diff(np.append(0, np.cumsum(sizes))[np.searchsorted(path, ends)], prepend=0)

    def _with_bytes(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``pieces`` with characters without a piece spelled as bytes, and the number of ids for each."""
        sizes, spelled = np.ones(len(pieces), np.int64), pieces >= self.unknown
        if not spelled.any():
            return pieces, sizes
        chars, number = np.unique(pieces[spelled], return_inverse=True)
        in_bytes = [self._name(c).encode() for c in chars.tolist()]
        n = np.array([len(b) for b in in_bytes])
        sizes[spelled] = n[number]
        ids = np.repeat(pieces, sizes)
        ids[np.repeat(spelled, sizes)] = self.byte_ids[np.frombuffer(b"".join(in_bytes), np.uint8)[_ranges((np.cumsum(n) - n)[number], n[number])]]
        return ids, sizes


def _spell(ids: np.ndarray, model: Model) -> str:
    text = b"".join(map(model.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if model.prefix and text.startswith(" ") else text


def encode_arrays(columns: Iterable[pa.Array], model: Model) -> Iterator[pa.Array]:
    """``token_ids`` and ``restored`` of every text of ``columns``, in arrays for about ``TEXT_BYTES`` of text each.

    So memory stays the same however much text a column holds.
    """
    unmerged = [c for c in "\n\t\r" if not any(c in p and len(p) > 1 for p in model.pieces)]
    breaks = "".join(map(re.escape, unmerged))
    words = re.compile(rf" *[^ {breaks}]+| +|[{breaks}]" if breaks else r" *[^ ]+| +")
    lattice, front = Lattice.of(model), " " if model.prefix else ""
    for column in columns:
        portion = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
        edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(column)]
        for low, high in zip(edges, edges[1:]):
            texts = [t or "" for t in column[low:high].to_pylist()]
            split = [words.findall(front + t.replace(SPACE, " ")) if t else [] for t in texts]
            ends = np.cumsum([0, *map(len, split)])
            numbers = defaultdict(count().__next__)
            word = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
            del split
            ids, sizes = lattice.compose(list(numbers))
            ids = ids[_ranges((np.cumsum(sizes) - sizes)[word], sizes[word])]
            offsets = np.append(0, np.cumsum(sizes[word]))[ends]
            restored = [_spell(ids[a:b], model) == t for a, b, t in zip(offsets, offsets[1:], texts)]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["token_ids", "restored"])


def encode(text: Column, model: Model) -> Column:
    """Struct of a text column: ``token_ids``, its piece ids, and ``restored``, whether they spell the text again.

    A null or empty text has no ids. A space mark in the text counts as a
    space. Both fields come from one pass, so that a task needs one worker.
    """

    @F.arrow_udf("struct<token_ids:array<int>,restored:boolean>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_arrays(columns, model)

    return encoded.asNondeterministic()(text)


def decode(ids: Column, model: Model) -> Column:
    """Text of an array of piece ids; bytes that are not UTF-8 become the replacement character, null stays null."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array([_spell(row.values.to_numpy(), model) if row.is_valid else None for row in column], pa.string())

    return decoded(ids)


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``documents`` with their ``token_ids``, the number of them and whether decoding gives the text back.

    A null text counts as empty. Only a text that itself holds the space mark
    differs after decoding. An input column of one of the new names is replaced.
    """
    model = load_model(model_path or default_model())
    names = [c for c in documents.columns if c not in ("token_ids", "n_tokens", "restored")]
    encoded = documents.select(*names, encode(F.col("text"), model).alias("token_ids"))
    return encoded.select(*names, "token_ids.token_ids", F.size("token_ids.token_ids").alias("n_tokens"), "token_ids.restored")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
