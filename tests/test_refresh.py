"""The refresh run: stages in order, the same tables on a rerun, publication only when complete."""

import tempfile
from pathlib import Path

from claimscope.operators.audit import fingerprint
from claimscope.plans.pipeline import ClaimsRefresh, published_run
from tests.oracle import data_root


def _fingerprints(spark, run: ClaimsRefresh) -> dict:
    names = ["fact_claims", "issue_log", "capacity_scenarios", "portfolio_metrics", "qa_checks", "dim_region",
             "calendar_dimension"]
    out = {}
    for name in names:
        df = run.read_fact() if name == "fact_claims" else spark.read.parquet(run.path(name))
        out[name] = fingerprint(df).first().fingerprint
    return out


def test_rerun_after_a_stop_publishes_the_same_tables(spark):
    root = data_root("sf0.001")
    base = Path(tempfile.mkdtemp(prefix="claimscope-refresh-"))
    first = ClaimsRefresh(spark, root, str(base / "run-a"))
    checks = {r.check_name: r.passed for r in first.run().collect()}
    assert len(checks) == 7
    assert published_run(spark, str(base)) == str(base / "run-a")

    stopped = ClaimsRefresh(spark, root, str(base / "run-b"))
    stopped.validate()  # a run stopped after its first stage is never published
    assert published_run(spark, str(base)) == str(base / "run-a")

    again = ClaimsRefresh(spark, root, str(base / "run-c"))
    assert {r.check_name: r.passed for r in again.run().collect()} == checks
    assert _fingerprints(spark, again) == _fingerprints(spark, first)
    assert published_run(spark, str(base)) == str(base / "run-c")
