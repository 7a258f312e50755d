"""Edge cases of validation, quality measures, roll-ups and streams, with results worked out by hand."""

import shutil

from pyspark.sql import functions as F

from claimscope.functions.parse import parse_decimal, parse_int
from claimscope.operators import findings, portfolio, quality
from claimscope.plans import streams
from claimscope.plans.extract import vocabulary
from claimscope.sources.tables import read_fact, read_manifest, read_raw, read_table


def test_unknown_column_names_are_missed_and_hide_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw, manifest, vocab = read_raw(spark, root), read_manifest(spark, root), vocabulary(spark, root)
    before = quality.confirm_manifest(raw, manifest, vocab).where("confirmed").count()
    unknown = manifest.limit(1).crossJoin(spark.range(120)).withColumns(
        {"column_name": F.concat(F.lit("a_column_"), "id"), "seed_id": F.concat(F.lit("X-"), "id"), "issue_type": F.lit("Missing Region")})
    both = quality.confirm_manifest(raw, manifest.unionByName(unknown.drop("id")), vocab)
    assert both.where("confirmed").count() == before > 0
    assert both.where("confirmed and column_name like 'a_column_%'").count() == 0


def test_numbers_followed_by_a_line_end_are_not_typed(spark):
    row = spark.createDataFrame([("7\n", "7")], "a string, b string").select(
        parse_int("a"), parse_decimal("a"), parse_int("b")).first()
    assert tuple(row) == (None, None, 7)


def test_copies_of_one_frequent_claim_are_all_found(spark):
    raw = spark.createDataFrame([(i, "C1" if i % 3 == 0 else f"D{i}") for i in range(9, 309)] + [(400, None), (401, None)],
                                "_raw_row_id long, claim_id string")
    found = {r["_raw_row_id"] for r in quality.duplicate_defects(raw).collect()}
    assert found == set(range(12, 309, 3))


def test_a_clean_extract_scores_one(spark):
    issues = spark.createDataFrame([], "issue_type string, claim_id string")
    (row,) = quality.data_quality_measures(issues, spark.range(10)).collect()
    assert (row["issue_type"], row["detected_issues"], row["raw_rows"], row["data_quality_score"]) == (None, 0, 10, 1.0)


def test_an_empty_fact_keeps_its_total(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rolled = portfolio.incurred_rollup(read_fact(spark, root).limit(0), read_table(spark, root, "dim_product"),
                                       read_table(spark, root, "dim_claim_type"))
    assert [(r["level"], r["claims"]) for r in rolled.collect()] == [("total", 0)]


def test_a_finding_without_source_says_so(spark):
    none = spark.createDataFrame([], "status string")
    row = findings._finding(spark, 1, "t", none, F.format_string("%s leads", "status"), F.lit("e"), "i", "a", "nothing to report").first()
    assert (row["observation"], row["evidence"]) == ("nothing to report", "")


def test_a_stream_reads_a_table_of_many_files_once(spark, data_dir, tmp_path):
    raw = read_table(spark, f"{data_dir}/sf0.001", "claims_raw")
    raw.repartition(3).write.parquet(str(tmp_path / "claims_raw.parquet"))
    for name in ("dim_region", "dim_status", "dim_claim_type"):
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", tmp_path)
    rows = raw.count()
    assert streams.stream_load_typed_claims(spark, str(tmp_path)).count() == rows
    raw.limit(5).write.mode("append").parquet(str(tmp_path / "claims_raw.parquet"))
    assert streams.stream_load_typed_claims(spark, str(tmp_path)).count() == rows + 5
