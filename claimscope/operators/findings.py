"""Narrative findings over a built star, and reconciliation of the published summary.

Each finding is computed by the same analysis operators the reports use and
phrased as one row of title, observation, evidence, implication and action.
A finding whose analysis yields nothing still produces its row, saying so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import portfolio as P
from claimscope.operators.review import capacity_scenarios

FINDING_COLUMNS = ("finding_order", "title", "observation", "evidence", "implication", "action")


def _pct(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("%.1f%%", F.round(c * 100, 1))


def _money(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("R "), F.format_number(c.cast("double"), 0))


def _finding(spark: SparkSession, order: int, title: str, source: DataFrame, observation: Column,
             evidence: Column, implication: str, action: str, missing: str) -> DataFrame:
    """One finding row from a source of at most one row; a fallback text when empty."""
    base = spark.range(1).select(F.lit(1).alias("_k"))
    joined = base.join(source.withColumns({"_k": F.lit(1), "_found": F.lit(True)}), "_k", "left")
    return joined.select(
        F.lit(order).alias("finding_order"), F.lit(title).alias("title"),
        F.coalesce(F.when(F.col("_found"), observation), F.lit(missing)).alias("observation"),
        F.coalesce(F.when(F.col("_found"), evidence), F.lit("")).alias("evidence"),
        F.lit(implication).alias("implication"), F.lit(action).alias("action"))


def portfolio_findings(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Eight findings: exposure leader, severity rise, aged backlog, weakest stage, risk
    hotspot, cycle time by product, complaints by SLA and the 10% review capacity."""
    spark = fact.sparkSession
    leader = P.exposure_share(fact, dims["dim_claim_type"]).where("is_leader")
    rise = P.severity_change(fact, dims["dim_region"]).where("is_leader")
    aged = P.aged_concentration(fact, dims["dim_status"])
    weakest = P.weakest_stage(fact, dims["dim_status"]).where("is_weakest")
    hotspot = P.risk_concentration(fact, dims["dim_region"]).where("is_highest")
    cycle = P.cycle_by_product(fact, dims["dim_product"]).agg(
        F.max_by("product", F.when(F.col("is_slowest"), 1).otherwise(0)).alias("slow"),
        F.max(F.when(F.col("is_slowest"), F.col("median_settlement_days"))).alias("slow_days"),
        F.max_by("product", F.when(F.col("is_fastest"), 1).otherwise(0)).alias("fast"),
        F.max(F.when(F.col("is_fastest"), F.col("median_settlement_days"))).alias("fast_days"),
        F.count(F.lit(1)).alias("products")).where(F.col("products") > 0)
    complaints = P.complaints_by_sla(fact, spark).agg(
        F.max(F.when(F.col("sla_met_flag") == 1, F.col("complaint_rate"))).alias("met"),
        F.max(F.when(F.col("sla_met_flag") == 0, F.col("complaint_rate"))).alias("missed"))
    capacity = capacity_scenarios(fact).where(F.col("capacity_pct") == 10)
    rows = [
        _finding(spark, 1, "Exposure leader", leader,
                 F.format_string("%s claims carry the largest share of incurred cost.", F.col("claim_type")),
                 F.concat(_pct("exposure_share"), F.lit(" of incurred from "),
                          F.format_number("claims", 0), F.lit(" claims")),
                 "Cost is concentrated in one claim type.", "Review reserving and recovery for this type.",
                 "No claims to rank."),
        _finding(spark, 2, "Severity rise", rise,
                 F.format_string("%s shows the largest change in mean claimed amount year on year.",
                                 F.col("region")),
                 F.concat(_pct("change"), F.lit(" change, "), _money("prior_severity"), F.lit(" to "),
                          _money("current_severity")),
                 "Claim values are moving unevenly between regions.", "Check pricing and repair costs there.",
                 "No region has claims in both comparison windows."),
        _finding(spark, 3, "Aged backlog", aged,
                 F.format_string("%d of %d open claims have been open thirty days or more.",
                                 F.col("aged_claims"), F.col("open_claims")),
                 F.concat(_pct("aged_claim_share"), F.lit(" of open claims, "), _pct("aged_reserve_share"),
                          F.lit(" of open reserve")),
                 "Aged claims hold reserve and delay settlement.", "Prioritise the oldest open claims.",
                 "No open claims."),
        _finding(spark, 4, "Weakest stage", weakest,
                 F.format_string("%s has the lowest SLA compliance among large open stages.", F.col("claim_status")),
                 F.concat(_pct("sla_compliance"), F.lit(" SLA over "), F.format_number("claims", 0), F.lit(" claims")),
                 "One stage holds claims past their targets.", "Add capacity or remove blockers at this stage.",
                 "No open status has enough claims."),
        _finding(spark, 5, "Risk hotspot", hotspot,
                 F.format_string("%s has the highest share of high and critical risk claims.", F.col("region")),
                 F.concat(_pct("high_risk_rate"), F.lit(" of "), F.format_number("claims", 0), F.lit(" claims")),
                 "Review effort should follow risk concentration.", "Weight review capacity towards this region.",
                 "No claims to rank."),
        _finding(spark, 6, "Cycle time by product", cycle,
                 F.format_string("%s settles slowest and %s fastest by median days.", F.col("slow"), F.col("fast")),
                 F.format_string("%.1f against %.1f median settlement days", F.col("slow_days"), F.col("fast_days")),
                 "Settlement speed differs by product.", "Compare handling steps between the two products.",
                 "No settled claims."),
        _finding(spark, 7, "Complaints by SLA", complaints,
                 F.lit("Claims that miss their SLA draw a different complaint rate than those that meet it."),
                 F.concat(_pct("missed"), F.lit(" complaints when missed, "), _pct("met"), F.lit(" when met")),
                 "Service delays show up in customer complaints.", "Track SLA breaches as a complaint driver.",
                 "No claims with an SLA flag."),
        _finding(spark, 8, "Review capacity at 10%", capacity,
                 F.format_string("Reviewing the top 10%% of the risk queue selects %d claims and captures %d targets.",
                                 F.col("claims_selected"), F.col("targets_captured")),
                 F.concat(F.lit("precision "), _pct("review_precision"), F.lit(", recall "), _pct("target_recall"),
                          F.lit(", lift "), F.format_string("%.2f", F.col("lift_vs_random"))),
                 "A ranked queue finds labelled targets faster than random review.",
                 "Size investigation capacity with the scenario table.", "No claims to rank."),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# Headline metrics recomputed from the fact and compared with the published summary.
RECONCILED_METRICS = ("claims", "open_claims", "settled_claims", "total_paid", "outstanding_reserve",
                      "total_incurred", "average_severity", "median_settlement_days", "sla_compliance",
                      "high_risk_claims")


def reconcile_metrics(published: DataFrame, fact: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Per headline metric: expected (published), actual (recomputed), tolerance and pass.

    The tolerance is max(0.02, |expected| x 1e-9). A metric that is null on both sides passes.
    """
    kpis = P.portfolio_kpis(fact, dim_status).select(
        F.col("total_claims").alias("claims"), "open_claims", "settled_claims", "total_paid",
        "outstanding_reserve", "total_incurred", "average_severity", "median_settlement_days",
        "sla_compliance", "high_risk_claims")

    def long_form(df: DataFrame, value: str) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(value)) for m in RECONCILED_METRICS])))

    both = long_form(published, "expected").join(long_form(kpis, "actual"), "metric", "full")
    tolerance = F.greatest(F.lit(0.02), F.abs(F.col("expected")) * 1e-9)
    difference = F.abs(F.col("actual") - F.col("expected"))
    return both.select("metric", "expected", "actual", tolerance.alias("tolerance"),
                       difference.alias("difference"),
                       F.coalesce(difference <= tolerance, F.col("expected").isNull() & F.col("actual").isNull()).alias("passed"))
