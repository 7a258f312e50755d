"""Per-claim business rules applied to the claims fact.

Each operator reduces the fact to one row per claim, attaches the few dimension
labels its rule needs (broadcast lookups of fixed-size tables), and evaluates the
row-local rule from :mod:`claimscope.functions.rules`. Only the portfolio
percentile needs a whole-table ranking, done by :func:`global_position`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import rules as R
from claimscope.operators.dedupe import distinct_claims
from claimscope.operators.measures import attach
from claimscope.operators.ranking import global_position
from claimscope.schemas import AS_OF, MONEY_TYPE


def severity_bands(fact: DataFrame) -> DataFrame:
    return distinct_claims(fact).select(
        "claim_id", R.severity_band("claim_amount").alias("severity_band"),
        R.severity_key("claim_amount").alias("severity_key"))


def with_complexity(claims: DataFrame, dim_claim_type: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``complexity_points`` and ``claim_complexity`` recomputed from amount, type and product."""
    labelled = attach(attach(claims, dim_claim_type.select("claim_type_key", F.col("claim_type").alias("_ctype")),
                             "claim_type_key", ["_ctype"]),
                      dim_product.select("product_key", F.col("product").alias("_product")),
                      "product_key", ["_product"])
    points = R.complexity_points("claim_amount", "_ctype", "_product")
    return (labelled.withColumn("complexity_points", points)
            .withColumn("claim_complexity", R.complexity_label("complexity_points"))
            .drop("_ctype", "_product"))


def claim_complexity(fact: DataFrame, dim_claim_type: DataFrame, dim_product: DataFrame) -> DataFrame:
    return with_complexity(distinct_claims(fact), dim_claim_type, dim_product).select(
        "claim_id", "complexity_points", "claim_complexity")


def prior_claims_count(fact: DataFrame, cap: int = 6) -> DataFrame:
    """Earlier claims (smaller claim id) on the same policy, capped at ``cap``.

    Only the first ``cap + 1`` claims of a policy can be below the cap, so the
    per-policy ranking keeps ``rn <= cap + 1``; Spark turns that filter into a
    group limit applied before the shuffle, so a fleet policy with a tenth of all
    claims sends at most ``cap + 1`` rows per map task. Every other claim gets
    ``cap``.
    """
    # Copies are identical rows, so the distinct (claim, policy) pairs are one row per claim.
    claims = fact.select("claim_id", "policy_id").distinct()
    by_policy = Window.partitionBy("policy_id").orderBy("claim_id")
    leading = (claims.withColumn("_rn", F.row_number().over(by_policy))
               .where(F.col("_rn") <= cap + 1).select("claim_id", "_rn"))
    return claims.join(leading, "claim_id", "left").select(
        "claim_id", "policy_id",
        F.least(F.coalesce(F.col("_rn") - 1, F.lit(cap)), F.lit(cap)).cast("int")
        .alias("prior_claims_count"))


def censor_dates(fact: DataFrame, as_of: _dt.date = _dt.date(2026, 6, 30)) -> DataFrame:
    """Restate claims as they stood at ``as_of``: cap the report date, recompute the
    reporting delay, and blank later milestones."""
    cut = F.lit(as_of)
    claims = distinct_claims(fact).where(F.col("loss_date") <= cut)
    report = F.when(F.col("report_date") > cut, cut).otherwise(F.col("report_date"))

    def blank_after(c):
        return F.when(F.col(c) > cut, F.lit(None).cast("date")).otherwise(F.col(c)).alias(c)

    return claims.select(
        "claim_id", report.alias("report_date"),
        F.datediff(report, F.col("loss_date")).cast("int").alias("reporting_delay_days"),
        blank_after("assignment_date"), blank_after("assessment_date"), blank_after("decision_date"))


def with_financials(claims: DataFrame) -> DataFrame:
    """Replace approved, reserve and incurred by the reserving rule; needs
    ``complexity_points``."""
    reserve = R.case_reserve("status_key", "complexity_points", "claim_amount",
                             "approved_amount", "paid_amount")
    return (claims
            .withColumn("reserve_amount", reserve)
            .withColumn("approved_amount", R.approved_after_decision("status_key", "approved_amount"))
            .withColumn("total_incurred", R.incurred("paid_amount", "reserve_amount")))


def claim_financials(fact: DataFrame, dim_claim_type: DataFrame, dim_product: DataFrame) -> DataFrame:
    claims = with_complexity(distinct_claims(fact), dim_claim_type, dim_product)
    return with_financials(claims).select(
        "claim_id", F.col("approved_amount").cast(MONEY_TYPE), F.col("reserve_amount").cast(MONEY_TYPE),
        F.col("total_incurred").cast(MONEY_TYPE))


def with_cycle_times(claims: DataFrame, dim_status: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Replace settlement days and open age as of ``as_of``."""
    flagged = attach(claims, dim_status.select("status_key", F.col("open_status_flag").alias("_open")),
                     "status_key", ["_open"])
    return (flagged
            .withColumn("settlement_days", R.settlement_days("status_key", "report_date", "settlement_date"))
            .withColumn("open_claim_age_days", R.open_age_days("_open", "report_date", as_of))
            .drop("_open"))


def cycle_times(fact: DataFrame, dim_status: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    return with_cycle_times(distinct_claims(fact), dim_status, as_of).select(
        "claim_id", "settlement_days", "open_claim_age_days")


def with_sla(claims: DataFrame) -> DataFrame:
    """Set SLA target and met flag; needs ``claim_complexity``, ``settlement_days`` and
    ``open_claim_age_days``."""
    return (claims.withColumn("sla_target_days", R.sla_target_days("claim_complexity"))
            .withColumn("sla_met_flag", R.sla_met("settlement_days", "open_claim_age_days",
                                                  "sla_target_days")))


def sla_compliance_flag(fact: DataFrame, dim_claim_type: DataFrame, dim_product: DataFrame,
                        dim_status: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    claims = with_complexity(distinct_claims(fact), dim_claim_type, dim_product)
    claims = with_sla(with_cycle_times(claims, dim_status, as_of))
    return claims.select("claim_id", "sla_target_days", "sla_met_flag")


def with_rescored_risk(claims: DataFrame, dim_claim_type: DataFrame, dim_channel: DataFrame,
                       dim_region: DataFrame, name: str = "fraud_risk_score") -> DataFrame:
    """Add the logistic risk score recomputed from the claim's attributes as ``name``."""
    labelled = attach(attach(attach(
        claims, dim_claim_type.select("claim_type_key", F.col("claim_type").alias("_ctype")),
        "claim_type_key", ["_ctype"]),
        dim_channel.select("channel_key", F.col("channel").alias("_channel")), "channel_key", ["_channel"]),
        dim_region.select("region_key", F.col("region").alias("_region")), "region_key", ["_region"])
    score = R.risk_score("reporting_delay_days", "prior_claims_count", "_ctype", "claim_amount",
                         "_channel", "policy_tenure_months", "_region")
    return labelled.withColumn(name, score).drop("_ctype", "_channel", "_region")


def fraud_risk_score(fact: DataFrame, dim_claim_type: DataFrame, dim_channel: DataFrame,
                     dim_region: DataFrame) -> DataFrame:
    claims = distinct_claims(fact).drop("fraud_risk_score")
    return with_rescored_risk(claims, dim_claim_type, dim_channel, dim_region).select(
        "claim_id", "fraud_risk_score")


def referral_flag(fact: DataFrame) -> DataFrame:
    return distinct_claims(fact).select(
        "claim_id", R.referral_flag("fraud_risk_score", "claim_amount").alias("fraud_referral_flag"))


def risk_bands(fact: DataFrame) -> DataFrame:
    return distinct_claims(fact).select(
        "claim_id", R.risk_band("fraud_risk_score").alias("risk_band"),
        R.risk_key("fraud_risk_score").alias("risk_key"))


def review_priority(fact: DataFrame) -> DataFrame:
    return distinct_claims(fact).select(
        "claim_id", R.review_priority("fraud_risk_score").alias("review_priority"))


def with_risk_percentile(claims: DataFrame) -> DataFrame:
    """Add ``risk_rank_percentile``: the claim's ordinal position by score (nulls
    first, ties by claim id) over all claims, divided by their number, half-even to
    six places; and ``ingestion_batch``, the report month."""
    ranked = global_position(claims, [F.col("fraud_risk_score").asc_nulls_first(),
                                      F.col("claim_id").asc_nulls_first()], "_risk_pos")
    total = ranked.agg(F.count(F.lit(1)).alias("_risk_n"))
    percentile = F.bround(F.col("_risk_pos").cast("decimal(20,0)") / F.col("_risk_n").cast("decimal(20,0)"), 6)
    return (ranked.crossJoin(F.broadcast(total))
            .withColumn("risk_rank_percentile", percentile.cast("double"))
            .withColumn("ingestion_batch", R.report_month("report_date"))
            .drop("_risk_pos", "_risk_n"))


def risk_rank_percentile(fact: DataFrame) -> DataFrame:
    claims = distinct_claims(fact).select("claim_id", "fraud_risk_score", "report_date")
    return with_risk_percentile(claims).select("claim_id", "risk_rank_percentile", "ingestion_batch")


def enrich_claims(fact: DataFrame, dim_claim_type: DataFrame, dim_product: DataFrame,
                  dim_status: DataFrame, dim_channel: DataFrame, dim_region: DataFrame,
                  as_of: _dt.date = AS_OF) -> DataFrame:
    """Every per-claim rule in one pass over one row per claim.

    Referral, band, priority and percentile use the stored score; the logistic
    score is returned beside them as ``rescored_risk_score``.
    """
    claims = distinct_claims(fact)
    claims = with_complexity(claims, dim_claim_type, dim_product)
    claims = with_financials(claims)
    claims = with_sla(with_cycle_times(claims, dim_status, as_of))
    claims = with_rescored_risk(claims, dim_claim_type, dim_channel, dim_region, "rescored_risk_score")
    claims = claims.select(
        "claim_id", R.severity_band("claim_amount").alias("severity_band"), "claim_complexity",
        F.col("approved_amount").cast(MONEY_TYPE), F.col("reserve_amount").cast(MONEY_TYPE),
        F.col("total_incurred").cast(MONEY_TYPE), "settlement_days", "open_claim_age_days",
        "sla_target_days", "sla_met_flag", "rescored_risk_score",
        R.referral_flag("fraud_risk_score", "claim_amount").alias("fraud_referral_flag"),
        R.risk_band("fraud_risk_score").alias("risk_band"),
        R.review_priority("fraud_risk_score").alias("review_priority"),
        "fraud_risk_score", "report_date")
    return with_risk_percentile(claims).select(
        "claim_id", "severity_band", "claim_complexity", "approved_amount", "reserve_amount",
        "total_incurred", "settlement_days", "open_claim_age_days", "sla_target_days",
        "sla_met_flag", "rescored_risk_score", "fraud_referral_flag", "risk_band",
        "review_priority", "risk_rank_percentile", "ingestion_batch")
