"""Readers for the claims tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.schemas import DIMENSIONS, RAW_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_claims")


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw extract with its columns bound by name, in extract order."""
    raw = read_table(spark, root, "claims_raw")
    return raw.select(*[F.col(c) for c in RAW_COLUMNS])


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "defect_manifest")


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All nine dimension tables by name."""
    return {name: read_table(spark, root, name) for name in DIMENSIONS}
