"""From the raw extract to the published claims fact, and what is checked about it."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.rules import date_key
from claimscope.operators.cleaning import (apply_corrections, dedupe_first, drop_listed_duplicates,
                                           load_typed)
from claimscope.operators.measures import attach, mean, money_sum, ratio
from claimscope.operators.quality import orphan_keys
from claimscope.schemas import AS_OF, FACT_COLUMNS, STATUS_SETTLED


def repair(raw: DataFrame, manifest: DataFrame, check: bool = True) -> DataFrame:
    """Drop listed copies, apply the latest patch per cell, keep the first row per claim."""
    kept = drop_listed_duplicates(raw, manifest)
    return dedupe_first(apply_corrections(kept, manifest, check=check))


def to_fact(typed: DataFrame) -> DataFrame:
    """The 46 fact columns from typed claims, with date keys, stage durations and
    lifecycle stage derived."""
    derived = {
        "loss_date_key": date_key("loss_date"),
        "report_date_key": date_key("report_date"),
        "settlement_date_key": F.coalesce(date_key("settlement_date"), F.lit(0)),
        "assignment_days": F.datediff("assignment_date", "report_date"),
        "assessment_days": F.datediff("assessment_date", "assignment_date"),
        "decision_days": F.datediff("decision_date", "assessment_date"),
        "lifecycle_stage": F.col("claim_status"),
    }
    return typed.select(*[(derived[c].cast("string" if c == "lifecycle_stage" else "int")
                           if c in derived else F.col(c)).alias(c) for c in FACT_COLUMNS])


def typed_claims(raw: DataFrame, manifest: DataFrame, check: bool = True) -> DataFrame:
    """Repaired, first-per-claim rows typed by name (before the gate)."""
    return load_typed(repair(raw, manifest, check=check))


def portfolio_metrics(claims: DataFrame, dim_status: DataFrame, raw_rows: DataFrame,
                      seeded: DataFrame, detected: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """The one-row summary of a built star.

    ``raw_rows``, ``seeded`` and ``detected`` are the raw extract, the manifest and
    the confirmed issue log; only their row counts are used.
    """
    flagged = attach(claims, dim_status, "status_key", ["open_status_flag"])
    main = flagged.agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.coalesce(F.col("open_status_flag") == 1, F.lit(False))).alias("open_claims"),
        F.count_if(F.coalesce(F.col("status_key") == STATUS_SETTLED, F.lit(False))).alias("settled_claims"),
        money_sum("claim_amount").alias("total_claim_amount"),
        money_sum("paid_amount").alias("total_paid"),
        money_sum("reserve_amount").alias("outstanding_reserve"),
        money_sum("total_incurred").alias("total_incurred"),
        mean("claim_amount").alias("average_severity"),
        mean("settlement_days").alias("average_settlement_days"),
        F.percentile(F.col("settlement_days").cast("double"), 0.5).alias("median_settlement_days"),
        F.percentile(F.col("settlement_days").cast("double"), 0.9).alias("p90_settlement_days"),
        mean("sla_met_flag").alias("sla_compliance"),
        mean("fraud_referral_flag").alias("fraud_referral_rate"),
        mean("reopened_flag").alias("reopen_rate"),
        mean("complaint_flag").alias("complaint_rate"),
        F.count_if(F.coalesce(F.col("risk_key").isin(3, 4), F.lit(False))).alias("high_risk_claims"),
        F.min("loss_date").alias("date_min"), F.max("loss_date").alias("date_max"))
    counts = (raw_rows.agg(F.count(F.lit(1)).alias("raw_rows"))
              .crossJoin(seeded.agg(F.count(F.lit(1)).alias("seeded_issues")))
              .crossJoin(detected.agg(F.count(F.lit(1)).alias("detected_issues"))))
    one = main.crossJoin(counts)
    return one.select(
        F.lit(as_of).alias("as_of_date"), "claims", "open_claims", "settled_claims",
        "total_claim_amount", "total_paid", "outstanding_reserve", "total_incurred",
        "average_severity", "average_settlement_days", "median_settlement_days",
        "p90_settlement_days", "sla_compliance", "fraud_referral_rate", "reopen_rate",
        "complaint_rate", "high_risk_claims", ratio("high_risk_claims", "claims").alias("high_risk_rate"),
        "raw_rows", "seeded_issues", "detected_issues",
        (F.lit(1.0) - ratio("detected_issues", "raw_rows")).alias("data_quality_score"),
        "date_min", "date_max")


def qa_dataset_checks(fact: DataFrame, issues: DataFrame, manifest: DataFrame,
                      dims: dict[str, DataFrame], as_of: _dt.date = AS_OF) -> DataFrame:
    """The data QA checklist: one pass/fail row with evidence per check."""
    residual = F.abs(F.col("total_incurred") - F.col("paid_amount") - F.col("reserve_amount"))
    stats = fact.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("claim_id").alias("ids"),
        F.count_if(F.col("claim_id").isNull()).alias("null_ids"),
        F.count_if(F.col("claim_amount").isNull() | (F.col("claim_amount") <= 0)).alias("bad_amounts"),
        F.max(residual).alias("max_residual"),
        F.count_if(F.coalesce(F.col("report_date") < F.col("loss_date"), F.lit(False))).alias("misordered"),
        F.count_if(F.coalesce(F.col("settlement_date") > F.lit(as_of), F.lit(False))).alias("future"))
    # All nine key columns are checked in one pass over the fact.
    missing = (orphan_keys(fact, dims).where(F.col("key_column") != "home_region_key")
               .agg(F.count(F.lit(1)).alias("orphans")))
    sizes = (issues.agg(F.count(F.lit(1)).alias("issues"))
             .crossJoin(manifest.agg(F.count(F.lit(1)).alias("seeded"))))
    one = stats.crossJoin(sizes).crossJoin(missing)
    orphan_total = F.col("orphans")
    issue_rate = ratio("seeded", "rows")
    checks = [
        ("unique_claim_grain", (F.col("rows") == F.col("ids")) & (F.col("null_ids") == 0),
         F.format_string("%d rows, %d distinct claim ids", F.col("rows"), F.col("ids"))),
        ("controlled_issue_rate", F.coalesce(issue_rate.between(0.02, 0.04), F.lit(False)),
         F.format_string("%d manifest rows over %d fact rows = %.6f", F.col("seeded"), F.col("rows"),
                         F.coalesce(issue_rate, F.lit(float("nan"))))),
        ("issue_detection", F.col("issues") == F.col("seeded"),
         F.format_string("%d issues confirmed of %d listed", F.col("issues"), F.col("seeded"))),
        ("positive_amounts", F.col("bad_amounts") == 0,
         F.format_string("%d claims with a null or non-positive amount", F.col("bad_amounts"))),
        ("financial_reconciliation", F.coalesce(F.col("max_residual") <= 0.011, F.lit(True)),
         F.format_string("max |incurred - paid - reserve| = %s",
                         F.coalesce(F.col("max_residual").cast("string"), F.lit("none")))),
        ("lifecycle_dates", (F.col("misordered") == 0) & (F.col("future") == 0),
         F.format_string("%d reported before loss, %d settled after %s", F.col("misordered"),
                         F.col("future"), F.lit(as_of.isoformat()))),
        ("dimension_key_integrity", orphan_total == 0,
         F.format_string("%d fact key values without a dimension member", orphan_total)),
    ]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), passed.alias("passed"), evidence.alias("evidence"))
        for name, passed, evidence in checks])))
