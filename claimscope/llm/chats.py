"""Chat logs: keep only the longest snapshot of each conversation, then render it.

Chat services log a conversation again after every reply, so most logged
conversations are the beginning of a longer one. Each turn gets a hash, and the
running sum of turn hashes identifies every prefix of a conversation. A
conversation whose own sum occurs as a proper prefix of another is dropped by an
anti-join; of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 1024
_SUMS = ["sum0", "sum1", "sum2", "sum3"]


def _turn_hashes() -> list[Column]:
    """Four 31-bit parts of two independent hashes; their sums cannot overflow a long."""
    one = F.xxhash64("turn", "role", "text")
    two = F.xxhash64(F.lit("second"), "text", "role", "turn")
    low = F.lit((1 << 31) - 1)
    return [part.alias(name) for name, part in zip(_SUMS, [
        one.bitwiseAND(low), F.shiftrightunsigned(one, 33), two.bitwiseAND(low), F.shiftrightunsigned(two, 33)])]


def prefix_sums(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): the number of turns up to it and their hash sums.

    Sums run inside blocks of turn numbers and are offset by the totals of the
    earlier blocks, so that a very long conversation spreads over many tasks.
    """
    rows = (turns.withColumn("part", F.floor(F.col("turn") / TURNS_PER_PART))
            .select("conv_id", "part", "turn", F.lit(1).cast("long").alias("turns"), *_turn_hashes()))
    sums = ["turns", *_SUMS]
    # rows of one turn number enter together, so their order does not matter
    per_turn = rows.groupBy("conv_id", "part", "turn").agg(*[F.sum(c).alias(c) for c in sums])
    totals = per_turn.groupBy("conv_id", "part").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
                           *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    upto = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    inside = per_turn.select("conv_id", "part", "turn", *[F.sum(c).over(upto).alias(c) for c in sums])
    match = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("part").eqNullSafe(F.col("_part"))
    return inside.join(before, match).select(
        "conv_id", "turn", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in sums])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, copies): conversations that no other one continues."""
    sums = ["turns", *_SUMS]
    prefixes = prefix_sums(turns)
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct(*sums)).alias("end")).select("conv_id", "end.*")
    inner = (prefixes.join(whole.select(F.col("conv_id").alias("_conv"), F.col("turns").alias("_turns")),
                           F.col("conv_id").eqNullSafe(F.col("_conv")))
             .where(F.col("turns") < F.col("_turns")).select(*sums).distinct())
    kept = whole.groupBy(*sums).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    return kept.join(inner, sums, "left_anti").select("conv_id", "turns", "copies")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as chat-formatted text.

    Takes (conv_id, turn, role, text) and returns (conv_id, part, turns, copies,
    text). Each turn reads ``<|role|>``, its text and ``<|end|>`` on lines of
    their own. A conversation is one row unless its turn numbers pass
    ``TURNS_PER_PART``; then its parts, in order, are its text.

    Repeated rows count once. Rows that share a turn number are ordered by role
    and text. A null turn sorts first, a null role reads ``unknown``, a null text
    is empty, and rows without conv_id form one conversation. Other columns are
    ignored. An empty table gives no rows.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "_conv").withColumnRenamed("turns", "_turns")
    parts = (turns.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")))
             .groupBy("conv_id", F.floor(F.greatest("turn", F.lit(0)) / TURNS_PER_PART).alias("part"))
             .agg(F.first("_turns").alias("turns"), F.first("copies").alias("copies"),
                  F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("said")))
    line = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n"))
    return parts.select("conv_id", "part", "turns", "copies",
                        F.array_join(F.transform("said", line), "").alias("text"))
