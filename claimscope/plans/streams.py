"""Streaming jobs over the raw extract: each runs to the end of the available files,
keeps its progress and its table in one folder per delivery under the shared checkpoint
root, and returns that table. A later call goes on with files that are new since, and
starts afresh if earlier ones were replaced or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.plans.extract import vocabulary
from claimscope.session import progress_dir
from claimscope.streaming import streams as S

#: A pattern, because only then Spark streams from a table that is a single file as well as from a folder
RAW_TABLE = "claims_raw.parque[t]"


def stream_load_typed_claims(spark: SparkSession, root: str) -> DataFrame:
    base = progress_dir(spark, "stream-typed", f"{root}/{RAW_TABLE}")
    source = S.raw_stream(spark, f"{root}/{RAW_TABLE}", "*")
    S.run(S.load_typed_stream(source, f"{base}/typed_claims", f"{base}/_checkpoint"))
    return S.read_typed_table(spark, f"{base}/typed_claims")


def stream_quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    base = progress_dir(spark, "stream-quarantine", f"{root}/{RAW_TABLE}")
    source = S.raw_stream(spark, f"{root}/{RAW_TABLE}", "*")
    S.run(S.quarantine_stream(source, vocabulary(spark, root), f"{base}/accepted", f"{base}/quarantined",
                              f"{base}/_checkpoint"))
    accepted = S.read_routed_table(spark, f"{base}/accepted")
    quarantined = S.read_routed_table(spark, f"{base}/quarantined")
    return accepted.unionByName(quarantined)


def stream_detect_defects(spark: SparkSession, root: str) -> DataFrame:
    base = progress_dir(spark, "stream-issues", f"{root}/{RAW_TABLE}")
    source = S.raw_stream(spark, f"{root}/{RAW_TABLE}", "*")
    S.run(S.defects_stream(source, vocabulary(spark, root), f"{base}/issues", f"{base}/_checkpoint"))
    return spark.read.schema(S.ISSUE_SCHEMA).parquet(f"{base}/issues")
