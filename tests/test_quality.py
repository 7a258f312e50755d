"""Defect rules, manifest patching, fingerprints, text scanning and the inject-repair round trip."""

import pytest
from pyspark.sql import functions as F

from claimscope.operators import audit, cleaning, inject, quality
from claimscope.operators.publish import repair
from claimscope.sources.tables import read_dimensions, read_fact
from tests.builders import fact, manifest, raw
from tests.oracle import data_root


@pytest.fixture(scope="module")
def dims(spark):
    return read_dimensions(spark, data_root("sf0.001"))


@pytest.fixture(scope="module")
def vocab(dims):
    return quality.Vocabulary.from_dimensions(dims["dim_region"], dims["dim_status"], dims["dim_claim_type"])


def _issues(df):
    return sorted((r._raw_row_id, r.issue_type) for r in df.collect())


def test_lower_case_type_is_mixed_capitalization_and_copies_are_duplicates(spark, vocab):
    rows = raw(spark, [
        {"_raw_row_id": 1, "claim_id": "C1", "claim_type": "theft"},
        {"_raw_row_id": 5, "claim_id": "C2"},
        {"_raw_row_id": 3, "claim_id": "C2"},
        {"_raw_row_id": 9, "claim_id": "C2"},
        {"_raw_row_id": 4, "claim_id": "C3", "claim_type": "Vandalism"},
        {"_raw_row_id": 6, "claim_id": "C4", "claim_type": None},
    ])
    assert _issues(quality.detect_defects(rows, vocab)) == [
        (1, "Mixed Capitalization"), (4, "Invalid Claim Type"), (5, "Duplicate Row"), (6, "Invalid Claim Type"),
        (9, "Duplicate Row")]


def test_padded_region_is_a_naming_issue_yet_accepted_after_normalising(spark, vocab):
    rows = raw(spark, [{"_raw_row_id": 1, "claim_id": "C1", "region": "Mpumalanga "},
                       {"_raw_row_id": 2, "claim_id": "C2", "region": "\u00a0 "},
                       {"_raw_row_id": 3, "claim_id": "C3", "region": "gauteng"}])
    assert _issues(quality.detect_defects(rows, vocab)) == [
        (1, "Inconsistent Region Naming"), (2, "Missing Region"), (3, "Inconsistent Region Naming")]
    outcome = {r._raw_row_id: r.validation_outcome for r in quality.quarantine_rules(rows, vocab).collect()}
    assert outcome == {1: "ACCEPT", 2: "QUARANTINE", 3: "QUARANTINE"}


def test_amount_date_and_channel_rules(spark, vocab):
    rows = raw(spark, [
        {"_raw_row_id": 1, "claim_id": "C1", "claim_amount": "-5.00"},
        {"_raw_row_id": 2, "claim_id": "C2", "claim_amount": "0"},
        {"_raw_row_id": 3, "claim_id": "C3", "claim_amount": "  "},
        {"_raw_row_id": 4, "claim_id": "C4", "claim_amount": "abc"},
        {"_raw_row_id": 5, "claim_id": "C5", "report_date": "2025-02-27", "loss_date": "2025-03-01"},
        {"_raw_row_id": 6, "claim_id": "C6", "report_date": "2025/02/27", "loss_date": "2025-03-01"},
        {"_raw_row_id": 7, "claim_id": "C7", "settlement_date": "2026-09-01"},
        {"_raw_row_id": 8, "claim_id": "C8", "channel": "  Broker"},
        {"_raw_row_id": 9, "claim_id": "C9", "channel": "Broker\u0007"},
        {"_raw_row_id": 10, "claim_id": "C10", "channel": None},
    ])
    assert _issues(quality.detect_defects(rows, vocab)) == [
        (1, "Negative Claim Amount"), (3, "Missing Claim Amount"), (5, "Incorrect Date Ordering"),
        (7, "Future Settlement Date"), (8, "Whitespace"), (10, "Blank Channel")]
    rules = {r._raw_row_id: r.amount_rule for r in quality.quarantine_rules(rows, vocab).collect()}
    assert [rules[i] for i in (1, 2, 3, 4)] == ["FAIL", "FAIL", "FAIL", "FAIL"]


def test_blank_patch_clears_the_cell_and_latest_patch_wins(spark):
    rows = raw(spark, [{"_raw_row_id": 1, "claim_id": "C1", "region": "Gauteng", "channel": "Broker"},
                       {"_raw_row_id": 2, "claim_id": "C2", "region": "GAUTENG"}])
    patches = manifest(spark, [
        ("SEED-000000001", 1, "C1", "channel", "Whitespace", "Low", "x", "<blank>", "r"),
        ("SEED-000000002", 2, "C2", "region", "Inconsistent Region Naming", "Medium", "GAUTENG", "Limpopo", "r"),
        ("SEED-000000003", 2, "C2", "region", "Inconsistent Region Naming", "Medium", "GAUTENG", "Gauteng", "r"),
    ])
    got = {r._raw_row_id: r for r in cleaning.apply_corrections(rows, patches).collect()}
    assert got[1].channel is None and got[1].region == "Gauteng"
    assert got[2].region == "Gauteng"


def test_patch_to_a_missing_row_fails(spark):
    rows = raw(spark, [{"_raw_row_id": 1, "claim_id": "C1"}])
    patches = manifest(spark, [("SEED-000000001", 7, "C7", "region", "Missing Region", "High", "<blank>", "Gauteng", "r")])
    with pytest.raises(cleaning.CorrectionTargetError):
        cleaning.apply_corrections(rows, patches)


def test_audit_counts_every_copy(spark):
    rows = fact(spark, [{"claim_id": "C1"}, {"claim_id": "C1"}, {"claim_id": "C2", "claim_amount": None}])
    got = {r.issue_type: (r.issue_count, r.affected_claims) for r in quality.audit_fact(rows).collect()}
    assert got == {"DUPLICATE_CLAIM": (2, 1), "INVALID_AMOUNT": (1, 1)}


def test_fingerprint_ignores_order_and_sees_every_change(spark):
    base = spark.createDataFrame([("a", 1, ""), ("b", None, "x"), ("b", None, "x")], "k string, v int, t string")
    fp = audit.fingerprint(base).first()
    assert fp.row_count == 3
    assert audit.fingerprint(base.orderBy(F.desc("k")).repartition(3)).first().fingerprint == fp.fingerprint
    changed = [
        spark.createDataFrame([("a", 1, None), ("b", None, "x"), ("b", None, "x")], "k string, v int, t string"),
        spark.createDataFrame([("a", 0, ""), ("b", None, "x"), ("b", None, "x")], "k string, v int, t string"),
        spark.createDataFrame([("a", 1, ""), ("b", None, "x")], "k string, v int, t string"),
        spark.createDataFrame([("a", 1, ""), ("a", 1, ""), ("b", None, "x")], "k string, v int, t string"),
    ]
    assert all(audit.fingerprint(c).first().fingerprint != fp.fingerprint for c in changed)


def test_sensitive_text_scan(spark):
    # Made-up documents for the test: the addresses, paths and tokens are not real.
    docs = spark.createDataFrame([
        (1, "Reach me at jane.doe@example.org today"),
        (2, r"Saved under C:\Users\jdoe\claims.xlsx"),
        (3, "token ghp_" + "a1B2" * 6 + " leaked"),
        (4, "The PASSWORD is not here"),
        (5, "nothing to see"),
        (6, None),
        (7, "\u00e9jane@example.org"),
        (8, "sk-short"),
    ], "doc_id long, text string")
    got = {r.doc_id: (r.has_term, r.has_email, r.has_user_path, r.has_secret)
           for r in audit.scan_sensitive(docs).collect()}
    assert got == {1: (False, True, False, False), 2: (False, False, True, False),
                   3: (False, False, False, True), 4: (True, False, False, False),
                   7: (False, True, False, False)}


def test_inject_then_validate_and_repair_round_trips(spark, dims):
    clean = inject.raw_form(read_fact(spark, data_root("sf0.01")), dims)
    corrupted, listed = inject.inject_defects(clean, seed=7)
    vocab = quality.Vocabulary.from_dimensions(dims["dim_region"], dims["dim_status"], dims["dim_claim_type"])
    confirmed = quality.confirm_manifest(corrupted, listed, vocab)
    assert confirmed.where(~F.col("confirmed")).count() == 0
    types = {r.issue_type for r in listed.select("issue_type").distinct().collect()}
    assert len(types) == 12
    repaired = repair(corrupted, listed)
    assert repaired.exceptAll(clean).count() == 0 and clean.exceptAll(repaired).count() == 0


def test_qa_checks_catch_orphans_amounts_and_repeats(spark, dims):
    from decimal import Decimal

    from claimscope.operators.publish import qa_dataset_checks

    claims = fact(spark, [{"claim_id": "C1", "handler_key": 31}, {"claim_id": "C2", "claim_amount": Decimal("0.00")},
                          {"claim_id": "C2"}])
    listed = manifest(spark, [("SEED-000000001", 1, "C1", "region", "Missing Region", "High", "<blank>", "Gauteng", "r")])
    issues = spark.createDataFrame([("DQ-00001", "C1")], "issue_id string, claim_id string")
    got = {r.check_name: r.passed for r in qa_dataset_checks(claims, issues, listed, dims).collect()}
    assert got == {"unique_claim_grain": False, "controlled_issue_rate": False, "issue_detection": True,
                   "positive_amounts": False, "financial_reconciliation": True, "lifecycle_dates": True,
                   "dimension_key_integrity": False}
