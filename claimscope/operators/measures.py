"""Reusable measure expressions, label lookups and exact quantiles.

Measures are built from additive parts (counts and sums) and divided at the end,
so a ratio is always pooled over its group and never averaged over sub-groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.ranking import global_position

MONEY_SUM = "decimal(28,2)"


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; null on a zero or null denominator."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean(c) -> Column:
    """Mean of the non-null values as a double, computed from an exact sum."""
    c = F.col(c) if isinstance(c, str) else c
    return ratio(F.sum(c), F.count(c))


def money_sum(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(MONEY_SUM)


def money_sum_or_zero(c) -> Column:
    return F.coalesce(money_sum(c), F.lit(0).cast(MONEY_SUM))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def attach(df: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join dimension attributes on ``key``; unmatched rows keep null attributes.

    Dimensions are small fixed tables; Spark's size check broadcasts them.
    """
    return df.join(dim.select(key, *columns), key, "left")


def mark_first(df: DataFrame, flag: str, *order: Column) -> DataFrame:
    """Set ``flag`` true on the first row of ``order`` and false elsewhere.

    Meant for small aggregated tables (one row per dimension member).
    """
    w = Window.orderBy(*order)
    return df.withColumn(flag, F.row_number().over(w) == 1)


def exact_quantiles(df: DataFrame, value: str, probabilities: list[float], groups: list[str],
                    names: list[str]) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    Sorts the non-null values of every group across the cluster instead of
    keeping a value map per group in one task, so a group with many distinct
    values (money amounts) never has to fit in memory. Returns one row per group
    having values, with one column per probability.
    """
    values = df.where(F.col(value).isNotNull()).select(
        *[F.col(g) for g in groups], F.col(value).cast("double").alias("_qv"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_qv"), F.rand(7)]
    ranked = global_position(values, order, "_qpos")
    starts = ranked.groupBy(*groups).agg(F.min("_qpos").alias("_qstart"),
                                         F.count(F.lit(1)).alias("_qn"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    targets = (starts
               .select(*groups, "_qstart", "_qn", F.posexplode(probs).alias("_qi", "_qp"))
               .withColumn("_qexact", F.col("_qp") * (F.col("_qn") - 1))
               .withColumn("_qlo", F.floor("_qexact").cast("long"))
               .withColumn("_qhi", F.ceil("_qexact").cast("long"))
               .withColumn("_qfrac", F.col("_qexact") - F.col("_qlo")))
    wanted = targets.select(
        *groups, "_qi", "_qfrac",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), (F.col("_qstart") + F.col("_qlo")).alias("pos")),
            F.struct(F.lit(1).alias("side"), (F.col("_qstart") + F.col("_qhi")).alias("pos")),
        )).alias("_qt")).select(*groups, "_qi", "_qfrac", "_qt.side", "_qt.pos")
    picked = wanted.join(ranked.select(F.col("_qpos").alias("pos"), "_qv"), "pos")
    per_p = picked.groupBy(*[F.col(g) for g in groups], "_qi").agg(
        F.max(F.when(F.col("side") == 0, F.col("_qv"))).alias("_qa"),
        F.max(F.when(F.col("side") == 1, F.col("_qv"))).alias("_qb"),
        F.max("_qfrac").alias("_qfrac"))
    per_p = per_p.withColumn("_q", F.col("_qa") + F.col("_qfrac") * (F.col("_qb") - F.col("_qa")))
    return per_p.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)])
