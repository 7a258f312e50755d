"""The fact that is published batch by batch: equal to a full build at every step; all rows are made up for the tests."""

import tempfile

import pytest
from pyspark.sql import functions as F

from claimscope.operators import publish as PB
from claimscope.operators.quality import GateError
from claimscope.plans.batches import BatchedClaims, incremental_claims_refresh
from tests import builders

MANIFEST = ("seed_id string, raw_row_id bigint, claim_id string, column_name string, issue_type string, severity string, "
            "original_value string, corrected_value string, resolution string")


def same(one, other):
    return sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


def test_every_batch_leaves_the_fact_of_a_full_build(spark):
    raw = builders.raw(spark, [
        {"_raw_row_id": 5, "claim_id": "A", "ingestion_batch": "1", "total_incurred": "10.00"},
        {"_raw_row_id": 6, "claim_id": "B", "ingestion_batch": "1", "total_incurred": "20.00"},
        {"_raw_row_id": 7, "claim_id": "B", "ingestion_batch": "1", "total_incurred": "21.00"},
        {"_raw_row_id": 2, "claim_id": "A", "ingestion_batch": "2", "total_incurred": "11.00"},
        {"_raw_row_id": 9, "claim_id": "B", "ingestion_batch": "2", "total_incurred": "22.00"},
        {"_raw_row_id": 8, "claim_id": "C", "ingestion_batch": "2", "total_incurred": None},
        {"_raw_row_id": 3, "claim_id": "A", "ingestion_batch": "3", "total_incurred": "12.00"},
        {"_raw_row_id": 1, "claim_id": "A", "ingestion_batch": "3", "total_incurred": "13.00"},
        {"_raw_row_id": 4, "claim_id": "C", "ingestion_batch": "3", "total_incurred": "14.00"}]).cache()
    manifest = spark.createDataFrame([
        ("S1", 1, "A", None, "Duplicate Row", "Low", None, None, "removed"),
        ("S2", 8, "C", "region", "Missing Region", "Low", None, "Limpopo", "patched")], MANIFEST)
    store = BatchedClaims(spark, tempfile.mkdtemp(prefix="claimscope-batches-"))
    with pytest.raises(LookupError):
        store.fact()
    for batch in "123":
        rows = raw.where(F.col("ingestion_batch") == batch)
        assert store.publish(batch, rows, manifest)
        full = PB.to_fact(PB.typed_claims(raw.where(F.col("ingestion_batch") <= batch), manifest, check=False))
        assert same(store.fact(), full)
        assert not store.publish(batch, rows, manifest) and same(store.fact(), full)
    report = [(r[0], *r[1:5], float(r[5])) for r in store.report().collect()]
    assert report == [("1", 3, 2, 0, 2, 30.0), ("2", 3, 1, 1, 3, 31.0), ("3", 3, 0, 1, 3, 45.0)]

    bad = builders.raw(spark, [{"_raw_row_id": 20, "claim_id": "D", "ingestion_batch": "4", "claim_amount": "-1.00"}])
    with pytest.raises(GateError):
        store.publish("4", bad, manifest)
    assert store.report().count() == 3 and same(store.fact(), full)
    assert store.publish("4", bad.withColumn("claim_amount", F.lit("1.00")), manifest) and store.fact().count() == 4


def test_the_job_publishes_the_batches_in_order(spark, tmp_path):
    builders.raw(spark, [{"_raw_row_id": 5, "claim_id": "A", "ingestion_batch": "2025-02"},
                         {"_raw_row_id": 6, "claim_id": "A", "ingestion_batch": "2025-01"},
                         {"_raw_row_id": 7, "claim_id": "B", "ingestion_batch": "2025-01"}]).write.parquet(f"{tmp_path}/claims_raw.parquet")
    spark.createDataFrame([], MANIFEST).write.parquet(f"{tmp_path}/defect_manifest.parquet")
    report = incremental_claims_refresh(spark, str(tmp_path)).collect()
    assert [tuple(r)[:5] for r in report] == [("2025-01", 2, 2, 0, 2), ("2025-02", 1, 0, 1, 2)]
    assert incremental_claims_refresh(spark, str(tmp_path)).collect() == report
