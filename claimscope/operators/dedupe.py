"""Claim grain: one row per claim, first copies and duplicate counts.

All of them aggregate with map-side combining, so copies of a claim are
combined inside each map task before the shuffle; a claim repeated on a third
of all rows costs one row per task on the wire, not a third of the table in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_claims(fact: DataFrame, key: str = "claim_id") -> DataFrame:
    """One row per claim of a fact whose rows equal in ``key`` are copies.

    Written as the aggregate it is (any row per key, since copies are equal), so
    columns a caller does not use are pruned from it.
    """
    return one_row_per(fact, [key])


def one_row_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` value, other columns taken from any row of the group."""
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*[F.col(f"`{k}`") for k in keys])
            .agg(*[F.first(F.col(f"`{c}`")).alias(c) for c in rest])
            .select(*[F.col(f"`{c}`") for c in df.columns]))


def first_per_claim(raw: DataFrame, key: str = "claim_id", order: str = "_raw_row_id") -> DataFrame:
    """The row with the lowest ``order`` per ``key``, all columns unchanged.

    ``order`` must be unique per row (the raw row number is). The lowest number
    per key comes from a narrow partial aggregate, and the rows are kept by a
    semi-join on that number: wide rows move at most once, and not at all when
    they are already partitioned by the row number (as after manifest patching).
    """
    firsts = raw.groupBy(key).agg(F.min(order).alias(order)).select(order)
    return raw.join(firsts, order, "left_semi").select(*raw.columns)


def duplicate_counts(raw: DataFrame, key: str = "claim_id") -> DataFrame:
    """Rows per key value as ``(key, duplicate_count)``."""
    return raw.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))


def with_duplicate_count(raw: DataFrame, key: str = "claim_id") -> DataFrame:
    """Add ``duplicate_count`` (rows sharing the key) and ``is_duplicate`` (0/1).

    The counts come from a partial aggregate joined back on the key; a null key
    counts the rows with a null key.
    """
    counts = duplicate_counts(raw, key)
    joined = raw.join(counts, raw[key].eqNullSafe(counts[key]), "left").drop(counts[key])
    return joined.withColumn("is_duplicate", (F.col("duplicate_count") > 1).cast("int"))
