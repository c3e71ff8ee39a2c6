"""Rendering logged conversations, each once and at its full length.

Chat services log a conversation after every turn, so a corpus holds many
snapshots that are prefixes of longer ones. Rolling hashes over the turns name
every prefix; a conversation whose whole text is a proper prefix of another is
dropped by an anti-join before the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.sources.tables import read_table

TURN = "<|{role}|>\n{text}<|end|>\n"


def _rolling(turns: Column) -> Column:
    """Hash of the first 1, 2, ... turns."""
    step = lambda seen, t: F.concat(
        seen, F.array(F.sha2(F.concat_ws(":", F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit("")), t["digest"]), 256))
    )
    return F.aggregate(turns, F.array().cast("array<string>"), step)


def whole_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of the conversations that no longer one begins with.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``
    (nulls first), equal numbers by role and text; repeated rows count once,
    and a null role or text differs from an empty one. Of conversations with
    the same turns the smallest ``conv_id`` stays, with their number in
    ``copies``. A null ``conv_id`` names no conversation and is left out.
    """
    digest = F.sha2(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}), 256)
    snapshots = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", F.struct("turn", digest.alias("digest")).alias("at"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set("at")).alias("turns"))
        .select("conv_id", _rolling(F.col("turns")).alias("prefixes"))
    )
    distinct = stored(
        snapshots.groupBy(F.element_at("prefixes", -1).alias("whole")).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("copies"),
            F.any_value("prefixes").alias("prefixes"),
        ),
        "conversations",
    )
    shorter = distinct.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    return distinct.join(shorter, "whole", "left_anti").select("conv_id", F.size("prefixes").alias("n_turns"), "copies")


def render(turns: DataFrame, template: str = TURN) -> DataFrame:
    """One row per remaining conversation: conv_id, n_turns, copies and the rendered ``text``.

    A null role renders as ``unknown``, a null text as nothing. A rendered
    conversation is one value, so it must fit into one row.
    """
    kept = whole_conversations(turns)
    before, between, after = template.replace("{role}", "\0").replace("{text}", "\0").split("\0")
    line = F.concat(
        F.lit(before), F.coalesce(F.col("role"), F.lit("unknown")), F.lit(between), F.coalesce(F.col("text"), F.lit("")), F.lit(after)
    )
    texts = (
        turns.select("conv_id", "turn", "role", "text")
        .join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text", line.alias("line")))).alias("turns"))
        .select("conv_id", F.array_join(F.col("turns.line"), "").alias("text"))
    )
    return kept.join(texts, "conv_id")


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct logged conversation at its full length, rendered for training."""
    return render(read_table(spark, data_dir, "conversations"))
