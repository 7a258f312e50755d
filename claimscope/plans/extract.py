"""Jobs over the raw claims extract and the defect manifest, and audits of the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import audit as A
from claimscope.operators import cleaning as C
from claimscope.operators import quality as Q
from claimscope.operators.relationships import restrict
from claimscope.plans.pipeline import new_run
from claimscope.schemas import REGIONAL_ROLE_REGIONS
from claimscope.session import saved
from claimscope.sources.files import read_manifest_csv, read_raw_csv
from claimscope.sources.tables import read_dimensions, read_fact, read_manifest, read_raw, read_table


def vocabulary(spark, root) -> Q.Vocabulary:
    return Q.Vocabulary.from_dimensions(read_table(spark, root, "dim_region"),
                                        read_table(spark, root, "dim_status"),
                                        read_table(spark, root, "dim_claim_type"))


def load_typed_claims(spark: SparkSession, root: str) -> DataFrame:
    return C.load_typed(read_raw(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    return A.infer_column_types(read_raw(spark, root))


def normalize_claim_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_labels(read_raw(spark, root))


def duplicate_claim_counts(spark: SparkSession, root: str) -> DataFrame:
    from claimscope.operators.dedupe import with_duplicate_count
    raw = read_raw(spark, root).select("_raw_row_id", "claim_id")
    return with_duplicate_count(raw).select("_raw_row_id", "claim_id", "duplicate_count", "is_duplicate")


def stage_clean_claims(spark: SparkSession, root: str) -> DataFrame:
    return C.stage_clean(read_fact(spark, root))


def drop_listed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_listed_duplicates(read_raw(spark, root), read_manifest(spark, root))


def apply_manifest_corrections(spark: SparkSession, root: str) -> DataFrame:
    return C.apply_corrections(read_raw(spark, root), read_manifest(spark, root), check=True)


def dedupe_first_claim(spark: SparkSession, root: str) -> DataFrame:
    return C.dedupe_first(read_raw(spark, root))


def restore_labels_from_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.restore_labels(read_raw(spark, root), read_table(spark, root, "dim_region"),
                            read_table(spark, root, "dim_channel"), read_table(spark, root, "dim_claim_type"),
                            read_table(spark, root, "dim_status"))


def encode_label_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.encode_keys(read_raw(spark, root), read_dimensions(spark, root))


def date_keys_and_durations(spark: SparkSession, root: str) -> DataFrame:
    return C.date_keys_and_durations(read_raw(spark, root))


def trim_text_columns(spark: SparkSession, root: str) -> DataFrame:
    return C.trim_text_columns(read_raw(spark, root))


def detect_defects(spark: SparkSession, root: str) -> DataFrame:
    return Q.detect_defects(read_raw(spark, root), vocabulary(spark, root))


def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Mark every raw row ACCEPT or QUARANTINE and write the two sets to tables of their own.

    The marked rows are written once and routed from there, so the rules run once.
    """
    ruled = saved(Q.quarantine_rules(read_raw(spark, root), vocabulary(spark, root)), "quarantine-rules")
    accepted, quarantined = (saved(ruled.where(F.col("validation_outcome") == outcome), name)
                             for outcome, name in (("ACCEPT", "accepted"), ("QUARANTINE", "quarantined")))
    return accepted.unionByName(quarantined)


def validate_raw_extract(spark: SparkSession, root: str) -> DataFrame:
    """Confirm listed defects, write the issue log and summary, fail on a miss."""
    return new_run(spark, root, "validate").validate()


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return new_run(spark, root, "validate").validation_summary()


def claims_gate_report(spark: SparkSession, root: str) -> DataFrame:
    return new_run(spark, root, "gate").gate_report()


def build_claims_star(spark: SparkSession, root: str) -> DataFrame:
    """Validate, repair, type, gate and publish the star; returns the published fact."""
    return new_run(spark, root, "star").build_star()


def refresh_from_csv(spark: SparkSession, root: str, raw_path: str, manifest_path: str) -> DataFrame:
    """Validate a CSV delivery of the extract and its manifest, then publish the star from it.

    ``root`` holds the dimension tables. Returns the published fact; nothing is
    built when a listed defect is not confirmed.
    """
    return new_run(spark, root, "csv-refresh", read_raw_csv(spark, raw_path),
                   read_manifest_csv(spark, manifest_path)).build_star()


def portfolio_metrics(spark: SparkSession, root: str) -> DataFrame:
    return new_run(spark, root, "metrics").metrics()


def qa_dataset_checks(spark: SparkSession, root: str) -> DataFrame:
    return new_run(spark, root, "qa").qa()


def claims_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh as one rerunnable entry point; returns the QA check rows."""
    return new_run(spark, root, "refresh").run()


def issues_in_context(spark: SparkSession, root: str) -> DataFrame:
    run = new_run(spark, root, "issues")
    return Q.issues_in_context(run.validate(), run.build_star(), run.dims["dim_status"], run.dims["dim_region"])


def data_quality_measures(spark: SparkSession, root: str) -> DataFrame:
    run = new_run(spark, root, "quality")
    return Q.data_quality_measures(run.validate(), run.raw)


def audit_fact(spark: SparkSession, root: str) -> DataFrame:
    return Q.audit_fact(read_fact(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_constraints(read_fact(spark, root), read_dimensions(spark, root))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_keys(read_fact(spark, root), read_dimensions(spark, root))


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return A.fingerprint(read_fact(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.column_profile(read_fact(spark, root))


def scan_sensitive_text(spark: SparkSession, root: str) -> DataFrame:
    return A.scan_sensitive(read_table(spark, root, "documents"))


def inject_defects(spark: SparkSession, root: str) -> DataFrame:
    """Corrupt a raw-form copy of the fact and return the manifest of what was changed."""
    from claimscope.operators.inject import inject_defects as corrupt, raw_form
    raw = raw_form(read_fact(spark, root), read_dimensions(spark, root))
    _, manifest = corrupt(raw)
    return manifest


def portfolio_findings(spark: SparkSession, root: str) -> DataFrame:
    """The eight narrative findings over the star built from the raw extract."""
    from claimscope.operators.findings import portfolio_findings as findings
    run = new_run(spark, root, "findings")
    return findings(run.build_star(), run.dims)


def reconcile_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Ten headline metrics of the published summary against a recomputation from the fact."""
    from claimscope.operators.findings import reconcile_metrics as reconcile
    run = new_run(spark, root, "reconcile")
    return reconcile(run.metrics(), run.build_star(), run.dims["dim_status"])


def issue_resolution_log(spark: SparkSession, root: str) -> DataFrame:
    """Every removal and cell correction of the star build, written beside the issue log."""
    return new_run(spark, root, "resolutions").resolution_log()


def regional_extract(spark: SparkSession, root: str) -> DataFrame:
    """Publish the regions, claims and issues that a regional manager may see; list every row.

    The three tables are written with all their columns. The region of the published
    claim decides, not the text of the raw row.
    """
    run = new_run(spark, root, "regional")
    tables = {"dim_region": run.dims["dim_region"], "fact_claims": run.build_star(), "data_quality_issues": run.validate()}
    allowed = restrict(tables, {"dim_region": F.col("region").isin(*REGIONAL_ROLE_REGIONS)})
    regions, claims, issues = (saved(allowed[name], f"regional-{name}") for name in tables)
    labelled = claims.select("claim_id", "region_key").join(regions.select("region_key", "region"), "region_key")

    def listed(name: str, rows: DataFrame, row_id: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col(row_id).cast("string").alias("row_id"), "region")

    return (listed("dim_region", regions, "region_key").unionByName(listed("fact_claims", labelled, "claim_id"))
            .unionByName(listed("data_quality_issues", issues.join(labelled, "claim_id"), "issue_id")))
