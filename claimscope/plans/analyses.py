"""Jobs for the portfolio analyses and measures over the published claims fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import portfolio as P
from claimscope.sources.tables import read_fact, read_table


def _dim(spark, root, name):
    return read_table(spark, root, name)


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    return P.monthly_performance(read_fact(spark, root))


def exposure_share(spark: SparkSession, root: str) -> DataFrame:
    return P.exposure_share(read_fact(spark, root), _dim(spark, root, "dim_claim_type"))


def severity_change(spark: SparkSession, root: str) -> DataFrame:
    return P.severity_change(read_fact(spark, root), _dim(spark, root, "dim_region"))


def aged_concentration(spark: SparkSession, root: str) -> DataFrame:
    return P.aged_concentration(read_fact(spark, root), _dim(spark, root, "dim_status"))


def weakest_stage(spark: SparkSession, root: str) -> DataFrame:
    return P.weakest_stage(read_fact(spark, root), _dim(spark, root, "dim_status"))


def risk_concentration(spark: SparkSession, root: str) -> DataFrame:
    return P.risk_concentration(read_fact(spark, root), _dim(spark, root, "dim_region"))


def cycle_by_product(spark: SparkSession, root: str) -> DataFrame:
    return P.cycle_by_product(read_fact(spark, root), _dim(spark, root, "dim_product"))


def complaints_by_sla(spark: SparkSession, root: str) -> DataFrame:
    return P.complaints_by_sla(read_fact(spark, root), spark)


def segment_exposure(spark: SparkSession, root: str) -> DataFrame:
    return P.segment_exposure(read_fact(spark, root), _dim(spark, root, "dim_product"),
                              _dim(spark, root, "dim_claim_type"), _dim(spark, root, "dim_region"))


def large_loss_exposure(spark: SparkSession, root: str) -> DataFrame:
    return P.large_loss_exposure(read_fact(spark, root), _dim(spark, root, "dim_claim_type"))


def open_backlog(spark: SparkSession, root: str) -> DataFrame:
    return P.open_backlog(read_fact(spark, root), _dim(spark, root, "dim_status"))


def handler_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return P.handler_scorecard(read_fact(spark, root), _dim(spark, root, "dim_handler"),
                               _dim(spark, root, "dim_status"))


def incurred_rollup(spark: SparkSession, root: str) -> DataFrame:
    return P.incurred_rollup(read_fact(spark, root), _dim(spark, root, "dim_product"),
                             _dim(spark, root, "dim_claim_type"))


def kpis_by_slice(spark: SparkSession, root: str) -> DataFrame:
    return P.kpis_by_slice(read_fact(spark, root), _dim(spark, root, "dim_product"),
                           _dim(spark, root, "dim_region"), _dim(spark, root, "dim_risk"))


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    return P.portfolio_kpis(read_fact(spark, root), _dim(spark, root, "dim_status"))


def selected_metric_value(spark: SparkSession, root: str) -> DataFrame:
    return P.selected_metric_value(read_fact(spark, root), _dim(spark, root, "dim_product"))


def regional_role_view(spark: SparkSession, root: str) -> DataFrame:
    return P.regional_role_view(read_fact(spark, root), _dim(spark, root, "dim_region"))


def backlog_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return P.backlog_by_age_band(read_fact(spark, root), _dim(spark, root, "dim_status"))
