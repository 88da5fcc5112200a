"""Collapse cumulative chat snapshots and render conversations.

Chat services often log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Rolling hashes over the turns
identify every beginning of every conversation; a conversation whose own hash is
a proper beginning of another is dropped by an anti-join, and equal ones keep the
smallest id. Only the conversations that remain are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolab.llm.common import table
from promolab.session import materialize

#: A conversation is hashed and rendered in parts of this many turn numbers.
PART_TURNS = 1000


def _digest(prefix: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "turn", "role", "text").alias(f"{prefix}{seed}")


def rolling_hashes(turns: DataFrame) -> DataFrame:
    """Add ``hash1, hash2``: a 128-bit hash of the conversation up to each turn.

    Hashes of single turns (with their number) are combined by exclusive or, so
    parts of a very long conversation are hashed apart and joined by their totals.
    """
    parts = turns.select("*", _digest("_t", 1), _digest("_t", 2))
    totals = parts.groupBy("conv_id", "part").agg(F.bit_xor("_t1").alias("_p1"), F.bit_xor("_t2").alias("_p2"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "part", *[
        F.coalesce(F.bit_xor(f"_p{i}").over(earlier), F.lit(0)).alias(f"_b{i}") for i in (1, 2)])
    # Rows that share a turn number enter the hash together.
    until = Window.partitionBy("conv_id", "part").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    return (parts.join(before, ["conv_id", "part"])
            .select(*turns.columns, *[F.bit_xor(f"_t{i}").over(until).bitwiseXOR(F.col(f"_b{i}")).alias(f"hash{i}")
                                      for i in (1, 2)]))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_logged`` (copies) of conversations that begin no longer one."""
    hashed = materialize(rolling_hashes(turns).select("conv_id", "turn", "hash1", "hash2").distinct())
    last = hashed.groupBy("conv_id").agg(F.max(F.struct("turn", "hash1", "hash2")).alias("_last"))
    whole = (last.groupBy("_last.hash1", "_last.hash2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged")))
    ends = last.select("conv_id", F.col("_last.turn").alias("_end"))
    beginnings = hashed.join(ends, "conv_id").where("turn < _end").select("hash1", "hash2").distinct()
    return whole.join(beginnings, ["hash1", "hash2"], "left_anti").select("conv_id", "n_logged")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render maximal conversations: ``conv_id, part, n_turns, n_logged, text``.

    Takes rows of ``conv_id, turn, role, text``; other columns are ignored. Turns
    are written in order as ``<|role|>``, a line break, the text and ``<|end|>``;
    the mark ``<|`` inside a text or role is broken up, so no text can pose as a
    turn. Repeated rows count once. Turns without a number come first, a missing
    role is ``unknown`` and a missing text is empty. Rows without ``conv_id``
    belong to no conversation. A conversation of over 1,000 turns has several
    rows, whose texts in order of ``part`` make up the whole.
    """
    def safe(column: str, missing: str) -> Column:
        return F.replace(F.coalesce(F.col(column), F.lit(missing)), F.lit("<|"), F.lit("< |"))

    turns = (conversations.where("conv_id is not null")
             .select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                     safe("role", "unknown").alias("role"), safe("text", "").alias("text"))
             .distinct().withColumn("part", F.greatest(F.lit(0), F.floor(F.col("turn") / PART_TURNS))))
    message = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("<|end|>\n"))
    written = turns.join(maximal_conversations(turns), "conv_id").groupBy("conv_id", "part").agg(
        F.count(F.lit(1)).alias("n_turns"), F.first("n_logged").alias("n_logged"),
        F.array_sort(F.collect_list(F.struct("turn", "role", message.alias("message")))).alias("_messages"))
    return written.select("conv_id", "part", "n_turns", "n_logged",
                          F.array_join("_messages.message", "").alias("text"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All maximal conversations of ``conversations``, rendered for training."""
    return format_chats(table(spark, data_dir, "conversations"))
