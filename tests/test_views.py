"""Restrictions along relationships and live SQL views; all claims are made up for the tests."""

import pytest
from claimscope.plans import analyses, enrichment, extract
from claimscope.plans.views import register_star
from claimscope.schemas import DIMENSIONS, REGIONAL_ROLE_REGIONS
from claimscope.sources.tables import read_dimensions
from tests import builders
from tests.oracle import data_root


def test_the_regional_extract_holds_allowed_regions_only(spark):
    root = data_root("sf0.001")
    found = {}
    for row in extract.regional_extract(spark, root).collect():
        found.setdefault(row.table_name, {})[row.row_id] = row.region
    labels = {r.region_key: r.region for r in read_dimensions(spark, root)["dim_region"].collect() if r.region in REGIONAL_ROLE_REGIONS}
    assert found["dim_region"] == {str(key): label for key, label in labels.items()}
    claims = {r.claim_id: labels[r.region_key] for r in extract.build_claims_star(spark, root).collect() if r.region_key in labels}
    assert found["fact_claims"] == claims
    issues = extract.validate_raw_extract(spark, root).collect()
    assert found["data_quality_issues"] == {r.issue_id: claims[r.claim_id] for r in issues if r.claim_id in claims}


def test_views_hold_the_rows_of_their_jobs_and_follow_their_tables(spark, tmp_path):
    root = data_root("sf0.001")
    register_star(spark, root)
    def rows(df):
        return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in df.collect())
    for view, job in {"vw_monthly_claims_performance": analyses.monthly_performance, "vw_handler_balanced_scorecard": analyses.handler_scorecard,
                      "vw_investigation_priority": enrichment.review_queue}.items():
        expected = job(spark, root)
        assert spark.table(view).columns == expected.columns
        assert rows(spark.table(view)) == rows(expected)

    for name, df in read_dimensions(spark, root).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert len(DIMENSIONS) == 9
    target = f"{tmp_path}/fact_claims.parquet"
    builders.fact(spark, [{"claim_id": "A"}, {"claim_id": "A"}]).write.parquet(target)
    register_star(spark, str(tmp_path))
    assert spark.sql("SELECT sum(claims) FROM vw_monthly_claims_performance").first()[0] == 1
    builders.fact(spark, [{"claim_id": "B"}, {"claim_id": "C"}]).write.mode("overwrite").parquet(target)
    assert spark.sql("SELECT sum(claims) FROM vw_monthly_claims_performance").first()[0] == 2
    assert spark.sql("SELECT count(*) FROM vw_investigation_priority").first()[0] == 8
