"""Column lists, types and business constants of the claims model.

The values below define the claims model itself: the reporting cut-off, the
calendar span, the controlled vocabularies and the thresholds of the business
rules. They are stated once here and passed to operators as defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Reporting cut-off date of the published portfolio and its calendar span.
AS_OF = _dt.date(2026, 8, 31)
CALENDAR_START = _dt.date(2024, 1, 1)
CALENDAR_END = _dt.date(2026, 8, 31)

# Investigation capacities (percent of the portfolio reviewed) offered by the model.
CAPACITIES = (5, 10, 15, 20)

# Regions visible to the regional reporting role.
REGIONAL_ROLE_REGIONS = ("Gauteng", "Western Cape", "KwaZulu-Natal")

# Claim types accepted by the publishing gate, in dimension key order.
CLAIM_TYPES = ("Collision", "Theft", "Weather", "Fire", "Liability", "Glass", "Hail",
               "Flood", "Accidental Damage")

# Claim types that earn a complexity point, and the product that earns one.
COMPLEX_CLAIM_TYPES = ("Fire", "Liability", "Flood", "Weather")
COMPLEX_PRODUCT = "Agricultural"

# Status keys with a fixed meaning in the measures.
STATUS_AWAITING_DOCUMENTS = 3
STATUS_AWAITING_SUPPLIER = 4
STATUS_UNDER_INVESTIGATION = 5
STATUS_SETTLED = 7
STATUS_REJECTED = 8
STATUS_CLOSED = 9

# A claim at or above this claimed amount is a large loss.
LARGE_LOSS_AMOUNT = 250000

# Money columns, in fact order.
MONEY_COLUMNS = ("claim_amount", "approved_amount", "paid_amount", "reserve_amount",
                 "total_incurred")

DATE_COLUMNS = ("loss_date", "report_date", "assignment_date", "assessment_date",
                "decision_date", "settlement_date")

KEY_COLUMNS = ("product_key", "region_key", "claim_type_key", "handler_key", "channel_key",
               "supplier_key", "status_key", "severity_key", "risk_key")

# Dimension table of each fact key.
KEY_DIMENSIONS = {
    "product_key": "dim_product",
    "region_key": "dim_region",
    "claim_type_key": "dim_claim_type",
    "handler_key": "dim_handler",
    "channel_key": "dim_channel",
    "supplier_key": "dim_supplier",
    "status_key": "dim_status",
    "severity_key": "dim_severity",
    "risk_key": "dim_risk",
}

DIMENSIONS = tuple(KEY_DIMENSIONS.values())

# Integer counts and 0/1 flags of the raw extract.
INT_COLUMNS = ("fraud_referral_flag", "synthetic_fraud_target_flag", "reopened_flag",
               "complaint_flag", "documentation_missing_flag", "sla_target_days",
               "settlement_days", "sla_met_flag", "reporting_delay_days", "prior_claims_count",
               "policy_tenure_months", "open_claim_age_days")

# The raw extract: 49 columns, all text except the row number.
RAW_COLUMNS = (
    "_raw_row_id", "claim_id", "policy_id", *DATE_COLUMNS, *KEY_COLUMNS,
    "product", "region", "claim_type", "handler", "channel", "supplier", "claim_status",
    *MONEY_COLUMNS, "fraud_risk_score", "fraud_referral_flag", "synthetic_fraud_target_flag",
    "risk_rank_percentile", "review_priority", "reopened_flag", "complaint_flag",
    "documentation_missing_flag", "sla_target_days", "settlement_days", "sla_met_flag",
    "reporting_delay_days", "prior_claims_count", "policy_tenure_months", "claim_complexity",
    "severity_band", "risk_band", "open_claim_age_days", "ingestion_batch",
)

RAW_SCHEMA = T.StructType(
    [T.StructField("_raw_row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:]]
)

MONEY_TYPE = T.DecimalType(18, 2)
SCORE_TYPE = T.DecimalType(5, 2)


def typed_raw_type(column: str) -> T.DataType:
    """The Spark type a raw column takes when typed by name."""
    if column == "_raw_row_id":
        return T.LongType()
    if column in DATE_COLUMNS:
        return T.DateType()
    if column in MONEY_COLUMNS:
        return MONEY_TYPE
    if column == "fraud_risk_score":
        return SCORE_TYPE
    if column == "risk_rank_percentile":
        return T.DoubleType()
    if column in KEY_COLUMNS or column in INT_COLUMNS:
        return T.IntegerType()
    return T.StringType()


TYPED_RAW_SCHEMA = T.StructType([T.StructField(c, typed_raw_type(c)) for c in RAW_COLUMNS])

# The published claims fact: 46 columns in publishing order.
FACT_COLUMNS = (
    "claim_id", "policy_id", *DATE_COLUMNS, "loss_date_key", "report_date_key",
    "settlement_date_key", *KEY_COLUMNS, *MONEY_COLUMNS, "fraud_risk_score",
    "fraud_referral_flag", "synthetic_fraud_target_flag", "risk_rank_percentile",
    "review_priority", "reopened_flag", "complaint_flag", "documentation_missing_flag",
    "sla_target_days", "settlement_days", "sla_met_flag", "reporting_delay_days",
    "prior_claims_count", "policy_tenure_months", "claim_complexity", "open_claim_age_days",
    "assignment_days", "assessment_days", "decision_days", "lifecycle_stage", "ingestion_batch",
)


def fact_type(column: str) -> T.DataType:
    if column in ("loss_date_key", "report_date_key", "settlement_date_key",
                  "assignment_days", "assessment_days", "decision_days"):
        return T.IntegerType()
    if column == "lifecycle_stage":
        return T.StringType()
    return typed_raw_type(column)


FACT_SCHEMA = T.StructType([T.StructField(c, fact_type(c)) for c in FACT_COLUMNS])

ISSUE_TYPES = (
    "Missing Region", "Missing Claim Amount", "Negative Claim Amount", "Blank Channel",
    "Inconsistent Region Naming", "Inconsistent Claim Status", "Incorrect Date Ordering",
    "Future Settlement Date", "Whitespace", "Mixed Capitalization", "Invalid Claim Type",
    "Duplicate Row",
)

# Manifest sentinels: an empty cell, and a copied row to drop.
BLANK_SENTINEL = "<blank>"
ROW_REMOVED_SENTINEL = "<row removed>"

#: Columns of the defect manifest
MANIFEST_COLUMNS = ["seed_id", "raw_row_id", "claim_id", "column_name", "issue_type", "severity", "original_value",
                    "corrected_value", "resolution"]
