"""Properties of the whole-table operators and checks on the physical plans."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimscope.operators import enrich, portfolio, review
from claimscope.operators.ranking import global_position
from claimscope.sources.tables import read_fact, read_table
from tests.oracle import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_position_equals_a_single_window(spark):
    rng = random.Random(3)
    # A hot score holds a third of the rows; nulls and ties on the score are included.
    rows = [(f"C{i:05d}", rng.choice([None, 1.5, 2.5, 7.0]) if i % 3 else 9.9) for i in range(3000)]
    df = spark.createDataFrame(rows, "claim_id string, score double").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("claim_id").asc()]
    ours = global_position(df, order, "pos")
    naive = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert ours.exceptAll(naive).count() == 0 and naive.exceptAll(ours).count() == 0
    assert ours.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first() == (1, 3000, 3000)


def test_global_position_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    plan = _plan(global_position(df, [F.col("k")], "pos")).splitlines()
    # The only single-partition step is the running total over one row per partition.
    singles = [i for i, line in enumerate(plan) if "SinglePartition" in line]
    assert singles
    for i in singles:
        assert any("keys=[_rank_pid" in line for line in plan[i + 1:i + 3])


def test_prior_claims_count_matches_a_plain_window(spark):
    fact = read_fact(spark, data_root("sf0.01"))
    ours = enrich.prior_claims_count(fact)
    claims = fact.dropDuplicates(["claim_id"])
    naive = claims.select("claim_id", "policy_id", F.least(
        F.row_number().over(Window.partitionBy("policy_id").orderBy("claim_id")) - 1, F.lit(6)
    ).cast("int").alias("prior_claims_count"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, naive.collect()))
    joined = ours.join(fact.select("claim_id", "loss_date"), "claim_id")
    assert joined.select("claim_id").distinct().count() == naive.count()


def test_prior_claims_limit_runs_before_the_shuffle(spark):
    plan = _plan(enrich.prior_claims_count(read_fact(spark, data_root("sf0.01"))))
    assert "WindowGroupLimit" in plan


def test_jobs_use_no_python_udf_and_broadcast_dimensions(spark):
    root = data_root("sf0.01")
    fact = read_fact(spark, root)
    df = portfolio.segment_exposure(fact, read_table(spark, root, "dim_product"),
                                    read_table(spark, root, "dim_claim_type"), read_table(spark, root, "dim_region"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_prunes_columns(spark):
    fact = read_fact(spark, data_root("sf0.01"))
    plan = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    text = review.review_capacity_measures(fact)._jdf.queryExecution().explainString(plan)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and "claim_amount" not in read_schema[0]


def test_repartitioning_does_not_change_results(spark):
    root = data_root("sf0.01")
    fact = read_fact(spark, root)
    dims = read_table(spark, root, "dim_claim_type")
    a = portfolio.exposure_share(fact, dims)
    b = portfolio.exposure_share(fact.repartition(13, "policy_id"), dims)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
