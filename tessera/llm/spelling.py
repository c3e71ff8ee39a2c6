"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced character tells them
apart. They are found through permuterm rotations: a word is marked at its end
and turned round at every place, so that ``word`` becomes ``word|``, ``ord|w``,
``rd|wo`` and so on. An edit then always happens at the end of some rotation,
and near words share everything before it. Once all rotations are sorted, the
words that share such a prefix stand together.

A word's form is its most frequent near word, if that is much more frequent
than the word itself. Following forms from word to word leads to the root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

#: Letters of a word: ASCII and Latin-1, the latter with its two signs.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form occurs at least so many times as often as its variant.
FACTOR = 10
#: Marks the end of a word; no letter.
END = "|"
#: Rotations of words above this length are hashed, since their text grows with the square of the length.
LONG = 64
#: Different words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 200_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of the words in the column ``text``, A-Z in lower case, that are long and frequent enough.

    A word is a run of letters that no other letter borders on. A null text has none.
    """
    pattern = re.compile(f"(?<![{LETTERS}])[{LETTERS}]{{{LEAST_LENGTH},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                if text.is_valid:
                    seen.update(pattern.findall(text.as_py().translate(_LOWER).decode()))
                if len(seen) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _hashed_rotations(column: pa.Array) -> pa.Array:
    """As ``rotations`` for long words, with a number in place of each prefix, in time that grows with the length.

    Words of just ``LONG`` characters have near ones on both sides of that
    length; their whole rotations are hashed and the others are text.
    """
    prime, base = 2**127 - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835

    def turned(word: str) -> Iterator[dict]:
        powers, tails = [1], [0]
        for letter in reversed(word):
            tails.append((ord(letter) * powers[-1] + tails[-1]) % prime)
            powers.append(powers[-1] * base % prime)
        head, n = 0, len(word)
        for at in range(n + 1):
            joined = lambda tail: str((tails[tail] * powers[1] * powers[at] + ord(END) * powers[at] + head) % prime)
            yield {"prefix": joined(n - at), "whole": True, "inserted": False}
            if at < n:
                if n > LONG:
                    yield {"prefix": joined(n - at - 1), "whole": False, "inserted": at == 0 or word[at] != word[at - 1]}
                head = (head * base + ord(word[at])) % prime

    kind = pa.struct([("prefix", pa.string()), ("whole", pa.bool_()), ("inserted", pa.bool_())])
    return pa.array([list(turned(word)) for word in column.to_pylist()], pa.list_(kind))


def rotations(words: DataFrame) -> DataFrame:
    """``words`` (word, n) once for every rotation, and once for every rotation without its last character.

    The first kind is ``whole``; the second leaves out the edited character.
    Of several equal characters in a row only the first counts as
    ``inserted``, so that two words meet once however long that row is.
    """
    length = F.length("word")
    at = words.where(length <= LONG).select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    head = F.concat(F.lit(END), F.expr("left(word, at)"))
    tail = lambda skipped: F.concat(F.expr(f"substring(word, at + 1 + {skipped})"), head)
    letter = lambda place: F.expr(f"substring(word, at + {place}, 1)")
    whole = at.where(length < LONG).select("word", "n", tail(0).alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("inserted"))
    new = (F.col("at") == 0) | (letter(1) != letter(0))
    edited = at.where(F.col("at") < length).select("word", "n", tail(1).alias("prefix"), F.lit(False).alias("whole"), new.alias("inserted"))
    hashed = F.arrow_udf(_hashed_rotations, "array<struct<prefix:string,whole:boolean,inserted:boolean>>")
    return whole.union(edited).union(words.where(length >= LONG).select("word", "n", F.inline(hashed("word"))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for the words of ``words`` (word, n) that have near ones; ``best`` holds the most frequent.

    The words that share a prefix differ in one character, so there are never
    more of them than letters. One pass over the sorted rotations tells each
    word how many neighbours it has there and which is the best.
    """
    together = Window.partitionBy("prefix").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.struct((-F.col("n")).alias("less"), "word")
    edited, inserted, whole = (F.when(c, rank) for c in (~F.col("whole"), F.col("inserted"), F.col("whole")))
    scanned = rotations(words).select(
        "word",
        "whole",
        "inserted",
        F.count(edited).over(together).alias("n_edited"),
        F.count(inserted).over(together).alias("n_inserted"),
        F.first(edited, ignorenulls=True).over(together).alias("first"),
        F.nth_value(edited, 2, ignoreNulls=True).over(together).alias("second"),
        F.first(inserted, ignorenulls=True).over(together).alias("longer"),
        F.first(whole, ignorenulls=True).over(together).alias("shorter"),
    )
    replaced = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    shorter = F.when(F.col("inserted"), F.col("shorter"))
    found = scanned.select(
        "word",
        F.when(F.col("whole"), F.col("n_inserted")).otherwise(F.col("n_edited") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
        F.when(F.col("whole"), F.col("longer")).otherwise(F.least(replaced, shorter)).alias("best"),
    )
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_forms(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``documents`` (text).

    ``form`` is the most frequent near word, the first in code-point order of
    equally frequent ones, if it occurs ``FACTOR`` times as often as the word.
    Without one it is null, as is its count ``form_n``, and the word is its
    own root. Repeated rows count each time.
    """
    words = stored(count_words(documents), "words")
    near = near_words(words)
    frequent = -F.col("best.less") >= FACTOR * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
