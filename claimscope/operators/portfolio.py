"""Portfolio analyses over the claims fact.

Every operator takes the fact as published (repeated rows allowed), reduces it
to one row per claim, joins only the dimensions it needs, and aggregates once.
Leaders and extremes are marked on the small aggregated table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.dedupe import distinct_claims
from claimscope.operators.measures import (MONEY_SUM, attach, count_where, exact_quantiles, mark_first, mean,
                                           money_sum, money_sum_or_zero, ratio)
from claimscope.functions.rules import is_large_loss
from claimscope.schemas import (AS_OF, REGIONAL_ROLE_REGIONS, STATUS_AWAITING_DOCUMENTS,
                                STATUS_AWAITING_SUPPLIER, STATUS_REJECTED, STATUS_SETTLED,
                                STATUS_UNDER_INVESTIGATION)


def monthly_performance(fact: DataFrame) -> DataFrame:
    """Claims, cost, severity, settlement time and SLA per loss month, with the value
    twelve rows earlier and a twelve-row rolling sum (rows, not calendar months)."""
    claims = distinct_claims(fact)
    monthly = claims.groupBy(
        F.year("loss_date").alias("loss_year"), F.month("loss_date").alias("loss_month")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        money_sum("total_incurred").alias("total_incurred"),
        mean("claim_amount").alias("average_severity"),
        mean("settlement_days").alias("average_settlement_days"),
        mean("sla_met_flag").alias("sla_compliance"),
    )
    # One row per month: the window runs over a table bounded by the calendar.
    order = Window.orderBy("loss_year", "loss_month")
    trailing = order.rowsBetween(-11, 0)
    return monthly.select(
        "loss_year", "loss_month", "claims", "total_incurred", "average_severity",
        "average_settlement_days", "sla_compliance",
        F.lag("claims", 12).over(order).alias("claims_prior_year"),
        F.lag("total_incurred", 12).over(order).alias("incurred_prior_year"),
        F.sum("claims").over(trailing).cast("bigint").alias("rolling_12m_claims"),
        F.sum("total_incurred").over(trailing).cast("decimal(28,2)").alias("rolling_12m_incurred"),
    ).orderBy("loss_year", "loss_month")


def exposure_share(fact: DataFrame, dim_claim_type: DataFrame) -> DataFrame:
    """Claims and incurred per claim type, its share of the portfolio, and the leader."""
    claims = attach(distinct_claims(fact), dim_claim_type, "claim_type_key", ["claim_type"])
    per_type = claims.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claims"), money_sum("total_incurred").alias("total_incurred"))
    total = Window.partitionBy()
    shared = per_type.withColumn(
        "exposure_share", ratio(F.col("total_incurred"), F.sum("total_incurred").over(total)))
    return mark_first(shared, "is_leader", F.col("total_incurred").desc_nulls_last(),
                      F.col("claim_type").asc_nulls_last()).select(
        "claim_type", "claims", "total_incurred", "exposure_share", "is_leader")


def severity_change(fact: DataFrame, dim_region: DataFrame,
                    current=(_dt.date(2026, 1, 1), _dt.date(2026, 8, 31)),
                    prior=(_dt.date(2025, 1, 1), _dt.date(2025, 8, 31))) -> DataFrame:
    """Mean claimed amount per region in a current window against a prior one."""
    claims = attach(distinct_claims(fact), dim_region, "region_key", ["region"])
    in_current = F.col("loss_date").between(F.lit(current[0]), F.lit(current[1]))
    in_prior = F.col("loss_date").between(F.lit(prior[0]), F.lit(prior[1]))
    windowed = claims.where(in_current | in_prior)
    per_region = windowed.groupBy("region").agg(
        mean(F.when(in_current, F.col("claim_amount"))).alias("current_severity"),
        mean(F.when(in_prior, F.col("claim_amount"))).alias("prior_severity"))
    both = per_region.where(F.col("current_severity").isNotNull()
                            & F.col("prior_severity").isNotNull())
    both = both.withColumn("change", F.try_divide(F.col("current_severity"),
                                                  F.col("prior_severity")) - 1)
    return mark_first(both, "is_leader", F.col("change").desc_nulls_last(),
                      F.col("region").asc_nulls_last()).select(
        "region", "current_severity", "prior_severity", "change", "is_leader")


def _with_open_flag(claims: DataFrame, dim_status: DataFrame) -> DataFrame:
    return attach(claims, dim_status, "status_key", ["open_status_flag"])


def aged_concentration(fact: DataFrame, dim_status: DataFrame, days: int = 30) -> DataFrame:
    """Share of open claims and of open reserve held by claims open ``days`` or more."""
    claims = _with_open_flag(distinct_claims(fact), dim_status)
    is_open = F.col("open_status_flag") == 1
    aged = is_open & (F.col("open_claim_age_days") >= days)
    out = claims.agg(
        count_where(is_open).alias("open_claims"),
        count_where(aged).alias("aged_claims"),
        money_sum_or_zero(F.when(is_open, F.col("reserve_amount"))).alias("open_reserve"),
        money_sum_or_zero(F.when(aged, F.col("reserve_amount"))).alias("aged_reserve"))
    return out.select(
        "open_claims", "aged_claims", ratio("aged_claims", "open_claims").alias("aged_claim_share"),
        "open_reserve", "aged_reserve", ratio("aged_reserve", "open_reserve").alias("aged_reserve_share"))


def weakest_stage(fact: DataFrame, dim_status: DataFrame, min_claims: int = 250) -> DataFrame:
    """Among open statuses with at least ``min_claims`` claims, the lowest SLA rate."""
    claims = attach(distinct_claims(fact), dim_status, "status_key",
                    ["claim_status", "open_status_flag"])
    per_status = claims.where(F.col("open_status_flag") == 1).groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claims"), mean("sla_met_flag").alias("sla_compliance"))
    qualified = per_status.where(F.col("claims") >= min_claims)
    return mark_first(qualified, "is_weakest", F.col("sla_compliance").asc_nulls_last(),
                      F.col("claim_status").asc_nulls_last()).select(
        "claim_status", "claims", "sla_compliance", "is_weakest")


def risk_concentration(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Share of High and Critical risk claims per region, and the highest region."""
    claims = attach(distinct_claims(fact), dim_region, "region_key", ["region"])
    per_region = claims.groupBy("region").agg(
        F.count(F.lit(1)).alias("claims"),
        count_where(F.col("risk_key").isin(3, 4)).alias("high_risk_claims"))
    per_region = per_region.withColumn("high_risk_rate", ratio("high_risk_claims", "claims"))
    return mark_first(per_region, "is_highest", F.col("high_risk_rate").desc_nulls_last(),
                      F.col("region").asc_nulls_last()).select(
        "region", "claims", "high_risk_claims", "high_risk_rate", "is_highest")


def cycle_by_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Median settlement days per product; the slowest and the fastest product."""
    claims = attach(distinct_claims(fact).where(F.col("settlement_days").isNotNull()),
                    dim_product, "product_key", ["product"])
    per_product = claims.groupBy("product").agg(
        F.count(F.lit(1)).alias("settled_claims"),
        F.percentile(F.col("settlement_days").cast("double"), 0.5).alias("median_settlement_days"))
    slow = Window.orderBy(F.col("median_settlement_days").desc_nulls_last(),
                          F.col("product").asc_nulls_last())
    fast = Window.orderBy(F.col("median_settlement_days").asc_nulls_last(),
                          F.col("product").asc_nulls_last())
    return per_product.select(
        "product", "settled_claims", "median_settlement_days",
        (F.row_number().over(slow) == 1).alias("is_slowest"),
        (F.row_number().over(fast) == 1).alias("is_fastest"))


def complaints_by_sla(fact: DataFrame, spark=None) -> DataFrame:
    """Complaint rate of claims that met their SLA against those that missed it."""
    claims = distinct_claims(fact).where(F.col("sla_met_flag").isin(0, 1))
    per_flag = claims.groupBy("sla_met_flag").agg(
        F.count(F.lit(1)).alias("claims"), mean("complaint_flag").alias("complaint_rate"))
    session = spark or fact.sparkSession
    both = session.range(2).select(F.col("id").cast("int").alias("sla_met_flag"))
    return both.join(F.broadcast(per_flag), "sla_met_flag", "left").select(
        "sla_met_flag", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("complaint_rate", F.lit(0.0)).alias("complaint_rate"))


def segment_exposure(fact: DataFrame, dim_product: DataFrame, dim_claim_type: DataFrame,
                     dim_region: DataFrame, top: int = 10) -> DataFrame:
    """Product x claim type x region segments ranked by incurred within product, the
    top ``top`` per product (ties kept), with shares taken before the cut."""
    claims = (distinct_claims(fact)
              .join(dim_product.select("product_key", "product"), "product_key")
              .join(dim_claim_type.select("claim_type_key", "claim_type"), "claim_type_key")
              .join(dim_region.select("region_key", "region"), "region_key"))
    seg = claims.groupBy("product", "claim_type", "region").agg(
        F.count(F.lit(1)).alias("claims"),
        money_sum("paid_amount").alias("paid"),
        money_sum("reserve_amount").alias("outstanding_reserve"),
        money_sum("total_incurred").alias("total_incurred"),
        mean("claim_amount").alias("average_severity"),
        money_sum_or_zero(F.when(is_large_loss("claim_amount"), F.col("total_incurred")))
        .alias("large_loss_exposure"))
    by_product = Window.partitionBy("product")
    ranked = seg.select(
        "*",
        F.rank().over(by_product.orderBy(F.col("total_incurred").desc_nulls_last()))
        .cast("int").alias("exposure_rank"),
        F.sum("total_incurred").over(by_product).cast("decimal(28,2)").alias("product_incurred"),
        F.sum("outstanding_reserve").over(Window.partitionBy()).cast("decimal(28,2)")
        .alias("portfolio_reserve"))
    return ranked.where(F.col("exposure_rank") <= top).select(
        "product", "claim_type", "region", "claims", "paid", "outstanding_reserve",
        "total_incurred", "average_severity", "large_loss_exposure", "exposure_rank",
        "product_incurred", "portfolio_reserve",
        ratio("total_incurred", "product_incurred").alias("share_of_product_incurred"),
        ratio("outstanding_reserve", "portfolio_reserve").alias("share_of_portfolio_reserve"))


def large_loss_exposure(fact: DataFrame, dim_claim_type: DataFrame) -> DataFrame:
    """Large-loss count and the incurred cost they carry per claim type key."""
    claims = distinct_claims(fact)
    large = is_large_loss("claim_amount")
    per_key = claims.groupBy("claim_type_key").agg(
        F.count(F.lit(1)).alias("claims"),
        count_where(large).alias("large_loss_count"),
        money_sum_or_zero(F.when(large, F.col("total_incurred"))).alias("large_loss_exposure"))
    return attach(per_key, dim_claim_type, "claim_type_key", ["claim_type"]).select(
        "claim_type_key", "claim_type", "claims", "large_loss_count", "large_loss_exposure")


def open_backlog(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Aged open counts, backlog share, waiting states and reserve per open claim."""
    claims = _with_open_flag(distinct_claims(fact), dim_status)
    is_open = F.col("open_status_flag") == 1
    out = claims.agg(
        count_where(is_open).alias("open_claims"),
        count_where(is_open & (F.col("open_claim_age_days") >= 30)).alias("open_30_plus"),
        count_where(is_open & (F.col("open_claim_age_days") >= 60)).alias("open_60_plus"),
        count_where(F.col("status_key") == STATUS_AWAITING_DOCUMENTS).alias("awaiting_documents"),
        count_where(F.col("status_key") == STATUS_AWAITING_SUPPLIER).alias("awaiting_supplier"),
        count_where(F.col("status_key") == STATUS_UNDER_INVESTIGATION).alias("under_investigation"),
        money_sum_or_zero("reserve_amount").alias("outstanding_reserve"))
    return out.select(
        "open_claims", "open_30_plus", "open_60_plus",
        ratio("open_30_plus", "open_claims").alias("backlog_pct"),
        "awaiting_documents", "awaiting_supplier", "under_investigation", "outstanding_reserve",
        ratio("outstanding_reserve", "open_claims").alias("reserve_per_open_claim"))


def handler_scorecard(fact: DataFrame, dim_handler: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Caseload, open workload, claim value, settlement time and service rates per handler."""
    claims = (distinct_claims(fact)
              .join(dim_handler.select("handler_key", "handler", "team"), "handler_key")
              .join(dim_status.select("status_key", "open_status_flag"), "status_key"))
    return claims.groupBy("handler_key", "handler", "team").agg(
        F.count(F.lit(1)).alias("claims_handled"),
        count_where(F.col("open_status_flag") == 1).alias("open_workload"),
        mean("claim_amount").alias("average_claim_value"),
        mean("settlement_days").alias("settlement_days"),
        mean("sla_met_flag").alias("sla_compliance"),
        mean("reopened_flag").alias("reopen_rate"),
        mean("complaint_flag").alias("complaint_rate"))


def incurred_rollup(fact: DataFrame, dim_product: DataFrame, dim_claim_type: DataFrame) -> DataFrame:
    """Claims, incurred and mean severity by product and claim type with product
    subtotals and a grand total, each recomputed from its own claims."""
    claims = attach(attach(distinct_claims(fact), dim_product, "product_key", ["product"]),
                    dim_claim_type, "claim_type_key", ["claim_type"])
    measures = [F.count(F.lit(1)).alias("claims"), money_sum("total_incurred").alias("total_incurred"),
                mean("claim_amount").alias("average_severity")]
    rolled = claims.rollup("product", "claim_type").agg(F.grouping_id().cast("int").alias("_gid"), *measures).where("_gid < 3")
    # An aggregate without keys keeps the grand total of an empty fact.
    no_label = F.lit(None).cast("string")
    rolled = rolled.unionByName(claims.agg(no_label.alias("product"), no_label.alias("claim_type"), F.lit(3).alias("_gid"), *measures))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "product")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "product", "claim_type", "claims",
                         "total_incurred", "average_severity")


def kpis_by_slice(fact: DataFrame, dim_product: DataFrame, dim_region: DataFrame,
                  dim_risk: DataFrame, loss_years=(2026,), risk_bands=("High", "Critical")) -> DataFrame:
    """Headline measures by product and region under loss-year and risk-band slicers."""
    allowed_risk = dim_risk.where(F.col("risk_band").isin(*risk_bands)).select("risk_key")
    claims = (distinct_claims(fact)
              .where(F.year("loss_date").isin(*loss_years))
              .join(allowed_risk, "risk_key", "left_semi"))
    claims = attach(attach(claims, dim_product, "product_key", ["product"]),
                    dim_region, "region_key", ["region"])
    per = claims.groupBy("product", "region").agg(
        F.count(F.lit(1)).alias("claims"),
        money_sum("total_incurred").alias("total_incurred"),
        mean("claim_amount").alias("average_severity"),
        F.sum("sla_met_flag").alias("_sla"),
        F.sum("fraud_referral_flag").alias("_ref"))
    return per.select("product", "region", "claims", "total_incurred", "average_severity",
                      ratio("_sla", "claims").alias("sla_compliance"),
                      ratio("_ref", "claims").alias("fraud_referral_rate"))


def portfolio_kpis(fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """The core measures of the whole portfolio in one row."""
    claims = _with_open_flag(distinct_claims(fact), dim_status)
    is_open = F.col("open_status_flag") == 1
    main = claims.agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_where(is_open).alias("open_claims"),
        count_where(F.col("status_key") == STATUS_SETTLED).alias("settled_claims"),
        count_where(F.col("status_key") == STATUS_REJECTED).alias("rejected_claims"),
        money_sum("claim_amount").alias("total_claim_amount"),
        money_sum("approved_amount").alias("total_approved"),
        money_sum("paid_amount").alias("total_paid"),
        money_sum("reserve_amount").alias("outstanding_reserve"),
        money_sum("total_incurred").alias("total_incurred"),
        mean("claim_amount").alias("average_severity"),
        mean("settlement_days").alias("average_settlement_days"),
        F.percentile(F.col("settlement_days").cast("double"), 0.5).alias("median_settlement_days"),
        F.percentile(F.col("settlement_days").cast("double"), 0.9).alias("p90_settlement_days"),
        F.sum("sla_met_flag").alias("_sla"),
        F.sum("reopened_flag").alias("_reopen"),
        F.sum("complaint_flag").alias("_complaint"),
        F.sum("fraud_referral_flag").alias("_referral"),
        count_where(F.col("risk_key") >= 3).alias("high_risk_claims"),
        mean("reporting_delay_days").alias("average_reporting_delay"),
        mean(F.when(is_open, F.col("open_claim_age_days"))).alias("average_open_age"))
    policies = claims.select("policy_id").where(F.col("policy_id").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("_policies"))
    handlers = claims.select("handler_key").where(F.col("handler_key").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("active_handlers"))
    # A global quantile (no groups) always yields exactly one row, null when empty.
    severity = exact_quantiles(claims, "claim_amount", [0.5, 0.9], [],
                               ["median_severity", "p90_severity"])
    one = main.crossJoin(policies).crossJoin(handlers).crossJoin(severity)
    return one.select(
        "total_claims", "open_claims", "settled_claims", "rejected_claims",
        ratio("total_claims", "_policies").alias("claims_per_policy"),
        "total_claim_amount", "total_approved", "total_paid", "outstanding_reserve",
        "total_incurred", "average_severity", "median_severity", "p90_severity",
        "average_settlement_days", "median_settlement_days", "p90_settlement_days",
        ratio("_sla", "total_claims").alias("sla_compliance"),
        ratio("_reopen", "total_claims").alias("reopen_rate"),
        ratio("_complaint", "total_claims").alias("complaint_rate"),
        ratio("_referral", "total_claims").alias("fraud_referral_rate"),
        "high_risk_claims", ratio("high_risk_claims", "total_claims").alias("high_risk_pct"),
        "active_handlers",
        ratio("total_claims", "active_handlers").alias("claims_per_handler"),
        ratio("open_claims", "active_handlers").alias("open_claims_per_handler"),
        "average_reporting_delay", "average_open_age")


# Selectable analysis metrics in selector order; Total Incurred is the default.
SELECTABLE_METRICS = ("Total Incurred", "Average Severity", "Settlement Days", "SLA Compliance",
                      "Fraud Referral Rate")
DEFAULT_METRIC = "Total Incurred"


def selected_metric_value(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each selectable metric per product, one row per (metric, product)."""
    claims = attach(distinct_claims(fact), dim_product, "product_key", ["product"])
    per = claims.groupBy("product").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_incurred").alias("_incurred"),
        mean("claim_amount").alias("_severity"),
        mean("settlement_days").alias("_settle"),
        F.sum("sla_met_flag").alias("_sla"),
        F.sum("fraud_referral_flag").alias("_ref"))
    values = [F.col("_incurred").cast("double"), F.col("_severity"), F.col("_settle"),
              ratio("_sla", "_n"), ratio("_ref", "_n")]
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), F.lit(i).alias("metric_order"),
                                 v.alias("value"))
                        for i, (name, v) in enumerate(zip(SELECTABLE_METRICS, values))])
    return per.select("product", F.inline(entries)).select(
        "metric", F.col("metric_order").cast("int").alias("metric_order"), "product",
        F.col("value").cast("double").alias("value"))


def regional_role_view(fact: DataFrame, dim_region: DataFrame,
                       regions=REGIONAL_ROLE_REGIONS) -> DataFrame:
    """The claims a regional user sees: those in the allowed regions, with the label."""
    allowed = dim_region.where(F.col("region").isin(*regions)).select("region_key", "region")
    return distinct_claims(fact).join(allowed, "region_key").select("claim_id", "region_key", "region")


def restrict_to_regions(fact: DataFrame, dim_region: DataFrame,
                        regions=REGIONAL_ROLE_REGIONS) -> DataFrame:
    """Fact rows of the allowed regions only; applied before any other filter or measure."""
    allowed = dim_region.where(F.col("region").isin(*regions)).select("region_key")
    return fact.join(allowed, "region_key", "left_semi")


AGE_BANDS = ("0-29", "30-59", "60-89", "90+")


def backlog_by_age_band(fact: DataFrame, dim_status: DataFrame, as_of=AS_OF) -> DataFrame:
    """Open claims and their reserve per stage group and age band, empty bands included.

    Age runs from the report date to ``as_of``; a missing or later report date counts as 0 days.
    """
    stages = dim_status.where(F.col("open_status_flag") == 1)
    age = F.greatest(F.datediff(F.lit(as_of), "report_date"), F.lit(0))
    band = F.element_at(F.array(*map(F.lit, AGE_BANDS)), F.least((age / 30).cast("int"), F.lit(3)) + 1)
    claims = distinct_claims(fact).select("status_key", "reserve_amount", band.alias("age_band"))
    held = claims.join(stages.select("status_key", "stage_group"), "status_key").select(
        "stage_group", "age_band", F.lit(1).alias("_claims"), "reserve_amount")
    empty = stages.select("stage_group", F.explode(F.array(*map(F.lit, AGE_BANDS))).alias("age_band"),
                          F.lit(0).alias("_claims"), F.lit(0).cast("decimal(18,2)").alias("reserve_amount"))
    return held.unionByName(empty).groupBy("stage_group", "age_band").agg(
        F.sum("_claims").alias("open_claims"), F.sum("reserve_amount").cast(MONEY_SUM).alias("outstanding_reserve"))
