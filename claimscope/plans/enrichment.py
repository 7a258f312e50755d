"""Jobs that recompute per-claim business rules, rankings and period views from the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import enrich as E
from claimscope.operators import periods as T
from claimscope.operators import portfolio as P
from claimscope.operators import review as V
from claimscope.operators import star as S
from claimscope.session import work_dir
from claimscope.sources.tables import read_dimensions, read_fact, read_table


def _dim(spark, root, name):
    return read_table(spark, root, name)


def severity_band(spark: SparkSession, root: str) -> DataFrame:
    return E.severity_bands(read_fact(spark, root))


def claim_complexity(spark: SparkSession, root: str) -> DataFrame:
    return E.claim_complexity(read_fact(spark, root), _dim(spark, root, "dim_claim_type"),
                              _dim(spark, root, "dim_product"))


def prior_claims_count(spark: SparkSession, root: str) -> DataFrame:
    return E.prior_claims_count(read_fact(spark, root))


def censor_dates(spark: SparkSession, root: str) -> DataFrame:
    return E.censor_dates(read_fact(spark, root))


def claim_financials(spark: SparkSession, root: str) -> DataFrame:
    return E.claim_financials(read_fact(spark, root), _dim(spark, root, "dim_claim_type"),
                              _dim(spark, root, "dim_product"))


def cycle_times(spark: SparkSession, root: str) -> DataFrame:
    return E.cycle_times(read_fact(spark, root), _dim(spark, root, "dim_status"))


def sla_compliance_flag(spark: SparkSession, root: str) -> DataFrame:
    return E.sla_compliance_flag(read_fact(spark, root), _dim(spark, root, "dim_claim_type"),
                                 _dim(spark, root, "dim_product"), _dim(spark, root, "dim_status"))


def fraud_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return E.fraud_risk_score(read_fact(spark, root), _dim(spark, root, "dim_claim_type"),
                              _dim(spark, root, "dim_channel"), _dim(spark, root, "dim_region"))


def referral_flag(spark: SparkSession, root: str) -> DataFrame:
    return E.referral_flag(read_fact(spark, root))


def risk_band(spark: SparkSession, root: str) -> DataFrame:
    return E.risk_bands(read_fact(spark, root))


def review_priority(spark: SparkSession, root: str) -> DataFrame:
    return E.review_priority(read_fact(spark, root))


def risk_rank_percentile(spark: SparkSession, root: str) -> DataFrame:
    return E.risk_rank_percentile(read_fact(spark, root))


def enrich_claims(spark: SparkSession, root: str) -> DataFrame:
    return E.enrich_claims(read_fact(spark, root), _dim(spark, root, "dim_claim_type"),
                           _dim(spark, root, "dim_product"), _dim(spark, root, "dim_status"),
                           _dim(spark, root, "dim_channel"), _dim(spark, root, "dim_region"))


def global_risk_rank(spark: SparkSession, root: str) -> DataFrame:
    return V.global_risk_rank(read_fact(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return V.review_queue(read_fact(spark, root))


def capacity_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """The scenario table per investigation capacity, written beside the claims tables it
    summarises (in the job's work folder) and read back."""
    out = f"{work_dir(spark, 'scenarios')}/capacity_scenarios"
    V.capacity_scenarios(read_fact(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def review_capacity_measures(spark: SparkSession, root: str) -> DataFrame:
    return V.review_capacity_measures(read_fact(spark, root))


def handler_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return V.handler_effectiveness(read_fact(spark, root))


def regional_handler_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    fact = P.restrict_to_regions(read_fact(spark, root), _dim(spark, root, "dim_region"))
    return V.handler_effectiveness(fact)


def claims_to_date(spark: SparkSession, root: str) -> DataFrame:
    return T.claims_to_date(read_fact(spark, root), spark)


def prior_year_comparison(spark: SparkSession, root: str) -> DataFrame:
    return T.prior_year_comparison(read_fact(spark, root), spark)


def rolling_twelve_months(spark: SparkSession, root: str) -> DataFrame:
    return T.rolling_twelve_months(read_fact(spark, root), spark)


def executive_attention(spark: SparkSession, root: str) -> DataFrame:
    return T.executive_attention(read_fact(spark, root), _dim(spark, root, "dim_status"), spark)


def claims_by_date_role(spark: SparkSession, root: str) -> DataFrame:
    return T.claims_by_date_role(read_fact(spark, root), spark, "report_date")


def claims_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return S.claims_with_dimensions(read_fact(spark, root), read_dimensions(spark, root))


def slicer_values(spark: SparkSession, root: str) -> DataFrame:
    return S.slicer_values(spark, _dim(spark, root, "dim_product"), _dim(spark, root, "dim_region"),
                           _dim(spark, root, "dim_risk"))


def review_queue_by_slice(spark: SparkSession, root: str) -> DataFrame:
    return V.review_queue_by_slice(read_fact(spark, root), _dim(spark, root, "dim_product"), _dim(spark, root, "dim_region"))


def review_fairness(spark: SparkSession, root: str) -> DataFrame:
    return V.review_fairness(read_fact(spark, root), read_dimensions(spark, root))


def period_measures_by_attribute(spark: SparkSession, root: str) -> DataFrame:
    return T.period_measures_by_attribute(read_fact(spark, root), _dim(spark, root, "dim_product"),
                                          _dim(spark, root, "dim_region"), _dim(spark, root, "dim_risk"))
