"""Quality rules whose limits follow the corpus.

Fixed limits on symbols, capitals or word lengths suit one language and one
kind of page. Here each limit comes from how the measure is spread over the
documents of the same language and source: quantile sketches are built in one
aggregation, merged per language, and a document is rejected when a measure
lies far outside the usual range. Two fixed rules stay: texts of under ten
words and texts that mostly repeat themselves are always rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.llm.words import SPACED, chunks, covered, hash_windows, hash_words, mix, owners, within
from tessera.sources.tables import read_table

#: Distances between the quartiles that a measure may lie beyond the upper quartile.
FENCE = 6.0
#: Documents of the language that a group's own quartiles are blended with.
PRIOR = 200
SKETCH_SIZE = 400
#: Measure, and what it may exceed the fence by; without it a group of equal values would reject any other value.
SLACK = {"symbol_share": 0.05, "capital_share": 0.15, "word_length": 4.0, "line_repetition": 0.5}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

_CLASSES = np.zeros((3, 256), np.int64)
_CLASSES[0, [b for b in range(256) if b & 0xC0 != 0x80 and b not in b" \t\n\v\f\r"]] = 1
_CLASSES[1, list(b"#*$%&|<>")] = 1
_CLASSES[2, list(range(65, 91))] = 1


def _repeated_words(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> np.ndarray:
    """Per text, the words in runs of ``size`` words that the text holds more than once."""
    owner, starts = owners(offsets), within(offsets, size)
    runs = hash_windows(words, size)[starts] ^ mix(owner[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(runs)
    same = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
    twice = np.unique(np.concatenate([order[same], order[same + 1]]))
    return np.bincount(owner[covered(starts[twice], size, len(words))], minlength=len(offsets) - 1)


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines)), len(lines)


def text_counts(text: Column) -> Column:
    """Struct of the counts named in ``COUNTS`` for a text column; a null or empty text counts zero everywhere."""

    @F.arrow_udf(f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>")
    def counts(column: pa.Array) -> pa.Array:
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        parts = [np.empty((0, len(COUNTS)), np.int64)]
        for low, high in chunks(texts):
            batch = texts[low:high]
            words, offsets = hash_words(batch, SPACED)
            letters = np.array([_CLASSES @ np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in batch])
            repeated, capitals = _repeated_words(words, offsets), letters[:, 2]
            lines = np.array([_line_counts(t) for t in batch])
            parts.append(np.column_stack([np.diff(offsets), letters[:, 0], letters[:, 1], lines[:, 0], repeated, capitals, lines[:, 1]]))
        table = np.concatenate(parts)
        return pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(COUNTS))], COUNTS)

    return counts.asNondeterministic()(text)


def _measures(counts: str) -> dict[str, Column]:
    """The measures that get a limit, null for a text without words."""
    share = lambda part, whole: F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{whole}"))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "word_length": share("word_chars", "n_words"),
        "line_repetition": share("n_dup_lines", "n_lines"),
    }


def limits(documents: DataFrame, counts: str) -> DataFrame:
    """Upper limit of every measure per (lang, source), from merged quantile sketches.

    One row per pair, null values of either being a group like any other. The
    quartiles of a group are blended with those of its language in proportion
    to its number of documents, so that small groups follow their language.
    """
    measures = _measures(counts)
    groups = stored(
        documents.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(name) for name, m in measures.items())
        ),
        "sketches",
    )
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(
        *(F.kll_merge_agg_double(F.col(name)).alias(f"_{name}") for name in measures)
    )
    own = F.col("n") / (F.col("n") + PRIOR)

    def quartile(name: str, rank: float) -> Column:
        at = lambda sketch: F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))
        wide = at(f"_{name}")
        return own * F.coalesce(at(name), wide) + (1 - own) * wide

    return groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        *(
            (quartile(name, 0.75) + FENCE * (quartile(name, 0.75) - quartile(name, 0.25)) + slack).alias(f"_{name}")
            for name, slack in SLACK.items()
        ),
    )


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the structs ``_counts`` and ``_verdict`` (base_failed, kept) added.

    Needs columns ``lang`` and ``source``; either may be null. Rows keep their
    other columns, and repeated rows are judged alike. A null or empty text
    has no words and fails.
    """
    counted = documents.withColumn("_counts", text_counts(F.col(text)))
    bounds = stored(limits(counted, "_counts"), "limits")
    measures = _measures("_counts")
    base = (F.col("_counts.n_words") < 10) | (100 * F.col("_counts.n_repeat_words") > 20 * F.col("_counts.n_words"))
    outside = F.lit(False)
    for name, measure in measures.items():
        outside = outside | F.coalesce(measure > F.col(f"_{name}"), F.lit(False))
    joined = counted.join(
        bounds, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    verdict = F.struct(base.alias("base_failed"), (~base & ~outside).alias("kept"))
    return joined.withColumn("_verdict", verdict).drop("_lang", "_source", *(f"_{name}" for name in measures))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged, whatever these are called."""
    packed = documents.select(F.struct("*").alias("document"), "text", "lang", "source")
    return judge(packed).where("_verdict.kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for every document."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *(f"_counts.{c}" for c in COUNTS[:5]), "_verdict.base_failed", "_verdict.kept")
