"""Small claims tables built row by row for tests; unspecified columns take plain defaults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from claimscope.schemas import FACT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

FACT_DEFAULTS = {
    "policy_id": "POL0000000001", "loss_date": dt.date(2025, 3, 1), "report_date": dt.date(2025, 3, 2),
    "loss_date_key": 20250301, "report_date_key": 20250302, "settlement_date_key": 0,
    "product_key": 1, "region_key": 1, "claim_type_key": 1, "handler_key": 1, "channel_key": 1,
    "supplier_key": 1, "status_key": 1, "severity_key": 1, "risk_key": 1,
    "claim_amount": Decimal("1000.00"), "approved_amount": Decimal("900.00"), "paid_amount": Decimal("0.00"),
    "reserve_amount": Decimal("100.00"), "total_incurred": Decimal("100.00"), "fraud_risk_score": Decimal("10.00"),
    "fraud_referral_flag": 0, "synthetic_fraud_target_flag": 0, "risk_rank_percentile": 0.5,
    "review_priority": "Routine", "reopened_flag": 0, "complaint_flag": 0, "documentation_missing_flag": 0,
    "sla_target_days": 35, "sla_met_flag": 1, "reporting_delay_days": 1, "prior_claims_count": 0,
    "policy_tenure_months": 24, "claim_complexity": "Standard", "open_claim_age_days": 10,
    "lifecycle_stage": "Open", "ingestion_batch": "2025-03",
}


def fact(spark, rows: list[dict]):
    """A fact table: every row needs a claim_id; other columns default."""
    out = []
    for r in rows:
        full = {**FACT_DEFAULTS, **r}
        out.append(tuple(full.get(f.name) for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(out, FACT_SCHEMA)


RAW_DEFAULTS = {
    "policy_id": "POL0000000001", "loss_date": "2025-03-01", "report_date": "2025-03-02",
    "product_key": "1", "region_key": "1", "claim_type_key": "1", "handler_key": "1", "channel_key": "1",
    "supplier_key": "1", "status_key": "1", "severity_key": "1", "risk_key": "1",
    "product": "Motor", "region": "Gauteng", "claim_type": "Collision", "handler": "Handler 01",
    "channel": "Broker", "supplier": "Repair Partner 01", "claim_status": "Open",
    "claim_amount": "1000.00", "approved_amount": "900.00", "paid_amount": "0.00", "reserve_amount": "100.00",
    "total_incurred": "100.00", "fraud_risk_score": "10.0", "fraud_referral_flag": "0",
    "synthetic_fraud_target_flag": "0", "risk_rank_percentile": "0.5", "review_priority": "Routine",
    "reopened_flag": "0", "complaint_flag": "0", "documentation_missing_flag": "0", "sla_target_days": "35",
    "sla_met_flag": "1", "reporting_delay_days": "1", "prior_claims_count": "0", "policy_tenure_months": "24",
    "claim_complexity": "Standard", "severity_band": "Low", "risk_band": "Low", "open_claim_age_days": "10",
    "ingestion_batch": "2025-03",
}


def raw(spark, rows: list[dict]):
    """A raw extract: every row needs _raw_row_id and claim_id; other cells default."""
    out = []
    for r in rows:
        full = {**RAW_DEFAULTS, **r}
        out.append(tuple(full.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(out, RAW_SCHEMA)




MANIFEST_SCHEMA = T.StructType([
    T.StructField("seed_id", T.StringType()), T.StructField("raw_row_id", T.LongType()),
    T.StructField("claim_id", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("issue_type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("original_value", T.StringType()), T.StructField("corrected_value", T.StringType()),
    T.StructField("resolution", T.StringType()),
])


def manifest(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
