"""Typing, inference and label lookups on crafted raw rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest

from claimscope.operators import audit, cleaning
from claimscope.sources.tables import read_dimensions
from tests.builders import raw
from tests.oracle import data_root


@pytest.fixture(scope="module")
def dims(spark):
    return read_dimensions(spark, data_root("sf0.001"))


def test_strict_typing_by_name(spark):
    rows = raw(spark, [
        {"_raw_row_id": 1, "claim_id": "C1", "loss_date": "2024-02-29", "claim_amount": "-12.5", "product_key": "12.0",
         "fraud_risk_score": "99.8", "risk_rank_percentile": "0.229008", "settlement_days": " 7"},
        {"_raw_row_id": 2, "claim_id": "C2", "loss_date": "2025-02-29", "claim_amount": "1,000.00", "product_key": "1.5",
         "fraud_risk_score": "1000", "risk_rank_percentile": "", "settlement_days": ""},
        {"_raw_row_id": 3, "claim_id": "C3", "loss_date": "2024/01/05", "claim_amount": "12.345", "product_key": "x",
         "fraud_risk_score": "", "risk_rank_percentile": "abc", "settlement_days": "-3"},
    ])
    got = {r._raw_row_id: r for r in cleaning.load_typed(rows).collect()}
    assert got[1].loss_date == dt.date(2024, 2, 29) and got[1].claim_amount == Decimal("-12.50")
    assert got[1].product_key == 12 and got[1].fraud_risk_score == Decimal("99.80")
    assert got[1].risk_rank_percentile == pytest.approx(0.229008) and got[1].settlement_days is None
    assert got[2].loss_date is None and got[2].claim_amount is None and got[2].product_key is None
    assert got[2].fraud_risk_score is None and got[2].risk_rank_percentile is None
    assert got[3].loss_date is None and got[3].claim_amount is None and got[3].settlement_days == -3
    assert got[1].claim_id == "C1" and got[1].region == "Gauteng"


def test_inferred_types_follow_all_values(spark):
    df = spark.createDataFrame([
        (1, "1", "1", "true", "x", None, "2.5", " 3"),
        (2, "2", None, "FALSE", "y", "", "3", "4"),
        (3, "-3", "4", "True", "1", None, "-1e3", "5"),
    ], "id long, ints string, gappy string, flags string, text string, empty string, nums string, padded string")
    got = {r.column_name: r.inferred_type for r in audit.infer_column_types(df, overrides={}).collect()}
    assert got == {"id": "int64", "ints": "int64", "gappy": "double", "flags": "boolean", "text": "string",
                   "empty": "string", "nums": "double", "padded": "string"}


def test_labels_restored_from_keys_and_encoded_from_labels(spark, dims):
    rows = raw(spark, [
        {"_raw_row_id": 1, "claim_id": "C1", "region_key": " 2 ", "region": "", "status_key": "7.0",
         "claim_status": "settled", "channel_key": "99", "channel": "Broker "},
        {"_raw_row_id": 2, "claim_id": "C2", "region_key": None, "region": "Gauteng", "claim_type_key": "abc",
         "claim_type": "theft", "severity_band": "Large Loss", "risk_band": "critical"},
    ])
    restored = {r._raw_row_id: r for r in cleaning.restore_labels(
        rows, dims["dim_region"], dims["dim_channel"], dims["dim_claim_type"], dims["dim_status"]).collect()}
    assert restored[1].region == "Western Cape" and restored[1].claim_status == "Settled"
    assert restored[1].channel == "Broker "
    assert restored[2].region == "Gauteng" and restored[2].claim_type == "theft"
    encoded = {r._raw_row_id: r for r in cleaning.encode_keys(rows, dims).collect()}
    assert encoded[1].region_key is None and encoded[1].status_key is None and encoded[1].channel_key is None
    assert encoded[2].region_key == 1 and encoded[2].claim_type_key is None
    assert encoded[2].severity_key == 4 and encoded[2].risk_key is None


def test_trim_keeps_inner_and_control_characters(spark):
    rows = raw(spark, [{"_raw_row_id": 1, "claim_id": " C1 ", "region": "\tFree  State　",
                        "channel": "\u0007Broker ", "supplier": "   "}])
    row = cleaning.trim_text_columns(rows).first()
    assert (row.claim_id, row.region, row.channel, row.supplier) == ("C1", "Free  State", "\u0007Broker", "")
