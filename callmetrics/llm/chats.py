"""Rendering logged conversations for training, without the snapshots of longer ones.

Chat logs often store a conversation again after every turn.  Each turn's
hash is rolled into that of the turns before, so equal hashes mean equal
beginnings.  A conversation whose last hash is found inside a longer one is a
snapshot of it; anti-joins leave the longest ones, which are then rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm.common import saved, table


def _turn_digest() -> Column:
    """Hash of role and text that tells null from empty and can't be shifted between the two."""
    marked = lambda c: F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
    return F.md5(F.concat(marked("role"), marked("text")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no other one continues; of equal ones the smallest.

    ``turns`` has ``conv_id, turn, role, text``.  Turns count in the order of
    their number, repeated rows once.  Rows with a null ``conv_id`` belong to no conversation.
    """
    hashed = (
        turns.where("conv_id IS NOT NULL").select("conv_id", "turn", _turn_digest().alias("digest"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "digest"))).alias("turns"))
    )
    roll = lambda seen, t: F.concat(seen, F.array(F.md5(F.concat(F.coalesce(F.get(seen, F.size(seen) - 1), F.lit("")), t["digest"]))))
    prefixes = saved(
        hashed.select("conv_id", F.aggregate("turns", F.array().cast("array<string>"), roll).alias("prefixes"))
        .select("conv_id", F.element_at("prefixes", -1).alias("whole"), F.slice("prefixes", F.lit(1), F.size("prefixes") - 1).alias("shorter")),
        "prefixes",
    )
    continued = prefixes.select(F.explode("shorter").alias("whole")).distinct()
    return prefixes.groupBy("whole").agg(F.min("conv_id").alias("conv_id")).join(continued, "whole", "left_anti").select("conv_id")


def render(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``(conv_id, n_turns, text)``: the turns of each conversation in order, each between markers and headed by its role.

    A null role is written as ``unknown``, a null text as an empty one.
    """
    body = F.concat(F.lit(start), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(f"{end}\n"))
    ordered = F.array_sort(F.collect_set(F.struct("turn", _turn_digest().alias("digest"), body.alias("body"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.body", "").alias("text")
    )


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest version of every logged conversation, rendered for training."""
    turns = table(spark, tables_dir, "conversations")
    return render(turns.join(maximal_conversations(turns), "conv_id", "left_semi"))
