"""Calendar-based time intelligence over loss dates.

Claims are first reduced to daily or monthly totals (one partial aggregate), then
laid on a dense calendar so that empty days and months exist. All windows run
over those calendar-sized tables, never over claim rows. Months are shifted by
a dense month index, so the prior year of 2025-02 is 2024-02 whole, leap day
included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.operators.dedupe import distinct_claims
from claimscope.operators.measures import MONEY_SUM, attach, ratio
from claimscope.schemas import CALENDAR_END, CALENDAR_START
from claimscope.sources.calendar import calendar_dimension, month_index, month_spine


def monthly_totals(fact: DataFrame, spark: SparkSession, start: _dt.date = CALENDAR_START,
                   end: _dt.date = CALENDAR_END) -> DataFrame:
    """Per calendar month of the span: claims, incurred, amount sum and count, SLA sum.

    Months without claims have zero counts and sums.
    """
    claims = distinct_claims(fact).where(F.col("loss_date").between(F.lit(start), F.lit(end)))
    per_month = claims.groupBy(month_index("loss_date").alias("month_index")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("total_incurred").cast(MONEY_SUM).alias("incurred"),
        F.sum("claim_amount").alias("amount_sum"),
        F.count("claim_amount").alias("amount_n"),
        F.sum("sla_met_flag").alias("sla_sum"))
    spine = month_spine(spark, start, end)
    return spine.join(F.broadcast(per_month), "month_index", "left").select(
        "year_month", "month_index",
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("incurred", F.lit(0).cast(MONEY_SUM)).alias("incurred"),
        "amount_sum", F.coalesce("amount_n", F.lit(0)).alias("amount_n"), "sla_sum")


def prior_year_comparison(fact: DataFrame, spark: SparkSession) -> DataFrame:
    """Each loss month against the same calendar month a year earlier."""
    months = monthly_totals(fact, spark).select(
        "year_month", "month_index", "claims", "incurred",
        ratio("amount_sum", "amount_n").alias("severity"),
        ratio("sla_sum", "claims").alias("sla"))
    prior = months.select((F.col("month_index") + 12).alias("month_index"),
                          F.col("claims").alias("claims_py"), F.col("incurred").alias("incurred_py"),
                          F.col("severity").alias("severity_py"), F.col("sla").alias("sla_py"))
    both = months.join(prior, "month_index", "left")

    def change(cur, old):
        return F.try_divide((F.col(cur) - F.col(old)).cast("double"), F.col(old).cast("double"))

    return both.select(
        "year_month", "claims", "claims_py", change("claims", "claims_py").alias("claims_yoy"),
        "incurred", "incurred_py", change("incurred", "incurred_py").alias("incurred_yoy"),
        "severity", "severity_py", change("severity", "severity_py").alias("severity_yoy"),
        "sla", "sla_py", (F.lit(100.0) * (F.col("sla") - F.col("sla_py"))).alias("sla_variance_pts"))


def rolling_twelve_months(fact: DataFrame, spark: SparkSession) -> DataFrame:
    """Claims and incurred over each month and the eleven calendar months before it."""
    months = monthly_totals(fact, spark)
    trailing = Window.orderBy("month_index").rangeBetween(-11, 0)
    return months.select(
        "year_month",
        F.sum("claims").over(trailing).cast("bigint").alias("rolling_12m_claims"),
        F.sum("incurred").over(trailing).cast(MONEY_SUM).alias("rolling_12m_incurred"))


def claims_to_date(fact: DataFrame, spark: SparkSession, start: _dt.date = CALENDAR_START,
                   end: _dt.date = CALENDAR_END) -> DataFrame:
    """Month-, quarter- and year-to-date claims and incurred for every calendar day."""
    claims = distinct_claims(fact).where(F.col("loss_date").between(F.lit(start), F.lit(end)))
    daily = claims.groupBy(F.col("loss_date").alias("date")).agg(
        F.count(F.lit(1)).alias("_claims"), F.sum("total_incurred").alias("_incurred"))
    days = calendar_dimension(spark, start, end).select("date")
    dense = days.join(F.broadcast(daily), "date", "left").select(
        "date", F.coalesce("_claims", F.lit(0)).alias("_claims"),
        F.coalesce("_incurred", F.lit(0).cast(MONEY_SUM)).alias("_incurred"),
        F.trunc("date", "month").alias("_m"), F.trunc("date", "quarter").alias("_q"),
        F.trunc("date", "year").alias("_y"))

    def to_date(period):
        return Window.partitionBy(period).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)

    return dense.select(
        "date",
        F.sum("_claims").over(to_date("_m")).cast("bigint").alias("claims_mtd"),
        F.sum("_claims").over(to_date("_q")).cast("bigint").alias("claims_qtd"),
        F.sum("_claims").over(to_date("_y")).cast("bigint").alias("claims_ytd"),
        F.sum("_incurred").over(to_date("_m")).cast(MONEY_SUM).alias("incurred_mtd"),
        F.sum("_incurred").over(to_date("_y")).cast(MONEY_SUM).alias("incurred_ytd"))


def _pct_text(value: F.Column) -> F.Column:
    """One decimal, half away from zero."""
    return F.format_string("%.1f", F.round(value, 1))


def executive_attention(fact: DataFrame, dim_status: DataFrame, spark: SparkSession) -> DataFrame:
    """The severity, SLA and aged-backlog statements for each loss month."""
    comparison = prior_year_comparison(fact, spark).select("year_month", "severity_yoy", "sla_variance_pts")
    claims = attach(distinct_claims(fact), dim_status, "status_key", ["open_status_flag"])
    is_open = F.col("open_status_flag") == 1
    backlog = (claims.where(is_open)
               .groupBy(F.date_format("loss_date", "yyyy-MM").alias("year_month"))
               .agg(F.count(F.lit(1)).alias("_open"),
                    F.count_if(F.coalesce(F.col("open_claim_age_days") >= 30, F.lit(False))).alias("_aged")))
    rows = comparison.join(backlog, "year_month", "left")
    d, v = F.col("severity_yoy"), F.col("sla_variance_pts")
    severity_text = (F.when(d.isNull(), F.lit("Severity comparison unavailable"))
                     .when(d >= 0, F.concat(F.lit("▲ Severity "), _pct_text(F.abs(d) * 100), F.lit("% YoY")))
                     .otherwise(F.concat(F.lit("▼ Severity "), _pct_text(F.abs(d) * 100), F.lit("% YoY"))))
    sla_text = (F.when(v.isNull(), F.lit("SLA comparison unavailable"))
                .when(v >= 0, F.concat(F.lit("▲ SLA compliance +"), _pct_text(v), F.lit(" pp")))
                .otherwise(F.concat(F.lit("▼ SLA compliance "), _pct_text(v), F.lit(" pp"))))
    aged = F.coalesce(F.col("_aged"), F.lit(0))
    share = F.when(F.coalesce(F.col("_open"), F.lit(0)) > 0,
                   _pct_text(aged.cast("double") / F.col("_open") * 100)).otherwise(F.lit(""))
    backlog_text = F.concat(F.lit("▲ 30+ day backlog: "), F.format_number(aged, 0),
                            F.lit(" claims ("), share, F.lit("%)"))
    return rows.select("year_month", severity_text.alias("severity_text"),
                       sla_text.alias("sla_text"), backlog_text.alias("backlog_text"))


def claims_by_date_role(fact: DataFrame, spark: SparkSession, role: str = "report_date") -> DataFrame:
    """Calendar attributes of each claim by the chosen date role."""
    if role not in ("loss_date", "report_date", "settlement_date"):
        raise ValueError(f"unknown date role {role!r}")
    calendar = calendar_dimension(spark).select(
        F.col("date").alias("role_date"), "year", "quarter", "year_month", "week", "day_name")
    claims = distinct_claims(fact).select("claim_id", F.col(role).alias("role_date"))
    return claims.join(F.broadcast(calendar), "role_date", "left").select(
        "claim_id", "role_date", "year", "quarter", "year_month", "week", "day_name")


def period_measures_by_attribute(fact: DataFrame, dim_product: DataFrame, dim_region: DataFrame, dim_risk: DataFrame,
                                 start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """To-date, prior-year and rolling measures per month for every product, region and risk band.

    Claims are added up once per combination of labels and month. Every member
    then gets all months of the calendar, so windows over rows follow the calendar.
    """
    claims = distinct_claims(fact)
    for dim, key, label in ((dim_product, "product_key", "product"), (dim_region, "region_key", "region"),
                            (dim_risk, "risk_key", "risk_band")):
        claims = attach(claims, dim, key, [label])
    attributes = ("product", "region", "risk_band")
    cells = claims.groupBy(F.trunc("loss_date", "month").alias("month"), *attributes).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("total_incurred").cast(MONEY_SUM).alias("incurred"),
        F.sum("claim_amount").cast(MONEY_SUM).alias("amount"), F.count("claim_amount").alias("amounts"),
        F.sum("sla_met_flag").alias("sla_met"))
    sums = ("claims", "incurred", "amount", "amounts", "sla_met")
    totals = cells.select("month", *sums, F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("member")) for a in attributes])))
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))).alias("month")
    empty = totals.select("attribute", "member").distinct().select(
        "attribute", "member", calendar, *[F.lit(0).cast(totals.schema[c].dataType).alias(c) for c in sums])
    months = (totals.where(F.col("month").between(F.lit(start), F.lit(end))).unionByName(empty)
              .groupBy("attribute", "member", "month").agg(*[F.sum(c).alias(c) for c in sums])
              .select("*", ratio("amount", "amounts").alias("severity"), ratio("sla_met", "claims").alias("sla")))
    series = Window.partitionBy("attribute", "member").orderBy("month")

    def to_date(column, period):
        within = Window.partitionBy("attribute", "member", F.trunc("month", period)).orderBy("month")
        return F.sum(column).over(within.rowsBetween(Window.unboundedPreceding, 0))

    known = months.select(
        "*", *[F.lag(c, 12).over(series).alias(f"{c}_py") for c in ("claims", "incurred", "severity", "sla")],
        to_date("claims", "quarter").alias("claims_qtd"), to_date("claims", "year").alias("claims_ytd"),
        to_date("incurred", "year").cast(MONEY_SUM).alias("incurred_ytd"),
        F.sum("claims").over(series.rowsBetween(-11, 0)).alias("rolling_12m_claims"),
        F.sum("incurred").over(series.rowsBetween(-11, 0)).cast(MONEY_SUM).alias("rolling_12m_incurred"))

    def change(column):
        return ratio(F.col(column) - F.col(f"{column}_py"), f"{column}_py").alias(f"{column}_yoy")

    return known.select(
        "attribute", "member", F.date_format("month", "yyyy-MM").alias("year_month"),
        "claims", "claims_qtd", "claims_ytd", "claims_py", change("claims"),
        F.col("incurred").cast(MONEY_SUM).alias("incurred"), "incurred_ytd",
        F.col("incurred_py").cast(MONEY_SUM).alias("incurred_py"), change("incurred"),
        "severity", "severity_py", change("severity"), "sla", "sla_py",
        (F.lit(100.0) * (F.col("sla") - F.col("sla_py"))).alias("sla_variance_pts"),
        "rolling_12m_claims", "rolling_12m_incurred")
