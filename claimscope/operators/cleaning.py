"""Cleaning of the raw claims extract: typing, trimming, normalising, repairing.

The manifest of known defects is a cell-level patch table that grows with the
extract, so patches are applied with one equi-join on the raw row number and
never broadcast blindly; each row's patches travel as one small map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.parse import parse_by_name, parse_int
from claimscope.functions.text import normalize_text, trim_ws
from claimscope.operators.dedupe import distinct_claims, first_per_claim
from claimscope.schemas import BLANK_SENTINEL, RAW_COLUMNS

LABEL_COLUMNS = ("region", "channel", "claim_type", "claim_status")
DUPLICATE_ROW = "Duplicate Row"


class CorrectionTargetError(RuntimeError):
    """A manifest patch targets a raw row that is missing or not unique."""


def load_typed(raw: DataFrame) -> DataFrame:
    """Type every raw column by its name; unparseable cells become null."""
    return raw.select(*[parse_by_name(c).alias(c) for c in raw.columns])


def trim_text_columns(raw: DataFrame) -> DataFrame:
    """Trim edge white space from every text column; null stays null."""
    text = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    return raw.select(*[trim_ws(c).alias(c) if c in text else F.col(c) for c in raw.columns])


def normalize_labels(raw: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Normalise the controlled labels: trim, empty to null, strip control characters."""
    return raw.select("_raw_row_id", *[normalize_text(c).alias(c) for c in columns])


def listed_duplicate_ids(manifest: DataFrame) -> DataFrame:
    return (manifest.where(F.col("issue_type") == DUPLICATE_ROW)
            .select(F.col("raw_row_id").alias("_raw_row_id")).distinct())


def drop_listed_duplicates(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Remove the raw rows that the manifest lists as duplicate copies."""
    return raw.join(listed_duplicate_ids(manifest), "_raw_row_id", "left_anti")


def latest_patches(manifest: DataFrame) -> DataFrame:
    """One patch per (raw row, column): the entry with the highest seed id.

    ``value`` is null for a ``<blank>`` correction.
    """
    patches = manifest.where(F.col("issue_type") != DUPLICATE_ROW)
    latest = patches.groupBy("raw_row_id", "column_name").agg(
        F.max_by("corrected_value", "seed_id").alias("corrected_value"))
    value = F.when(F.col("corrected_value") == BLANK_SENTINEL, F.lit(None).cast("string")).otherwise(
        F.col("corrected_value"))
    return latest.select("raw_row_id", "column_name", value.alias("value"))


def bad_correction_targets(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Patch targets that match no raw row or more than one: (raw_row_id, matches)."""
    targets = (manifest.where(F.col("issue_type") != DUPLICATE_ROW)
               .select(F.col("raw_row_id").alias("_raw_row_id")).distinct())
    rows = raw.groupBy("_raw_row_id").agg(F.count(F.lit(1)).alias("matches"))
    return (targets.join(rows, "_raw_row_id", "left")
            .select(F.col("_raw_row_id").alias("raw_row_id"),
                    F.coalesce("matches", F.lit(0)).alias("matches"))
            .where(F.col("matches") != 1))


def check_correction_targets(raw: DataFrame, manifest: DataFrame) -> None:
    """Raise :class:`CorrectionTargetError` unless every patch targets exactly one row."""
    bad = bad_correction_targets(raw, manifest)
    sample = bad.orderBy("raw_row_id").limit(20).collect()
    if sample:
        total = bad.count()
        listed = ", ".join(f"{r.raw_row_id} ({r.matches} rows)" for r in sample)
        raise CorrectionTargetError(
            f"{total} correction targets do not match exactly one raw row: {listed}")


def apply_corrections(raw: DataFrame, manifest: DataFrame, check: bool = True) -> DataFrame:
    """Overwrite patched cells with the latest correction; ``<blank>`` clears a cell.

    A patch to null differs from no patch: cells are replaced by key presence.
    With ``check``, refuses patches whose target row is missing or not unique.
    """
    if check:
        check_correction_targets(raw, manifest)
    per_row = latest_patches(manifest).groupBy("raw_row_id").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("_patch"))
    joined = raw.join(per_row.withColumnRenamed("raw_row_id", "_raw_row_id"), "_raw_row_id", "left")
    patched = []
    for c in raw.columns:
        if c == "_raw_row_id":
            patched.append(F.col(c))
            continue
        hit = F.coalesce(F.map_contains_key(F.col("_patch"), F.lit(c)), F.lit(False))
        patched.append(F.when(hit, F.col("_patch").getItem(c)).otherwise(F.col(c)).alias(c))
    return joined.select(*patched)


def dedupe_first(raw: DataFrame) -> DataFrame:
    """One raw row per claim id: the one with the lowest raw row number."""
    return first_per_claim(raw, "claim_id", "_raw_row_id")


def restore_labels(raw: DataFrame, dim_region: DataFrame, dim_channel: DataFrame,
                   dim_claim_type: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Repair the four labels from their surrogate keys; keep the raw label when the
    key is null, not an integer, or matches no member."""
    specs = (("region", "region_key", dim_region), ("channel", "channel_key", dim_channel),
             ("claim_type", "claim_type_key", dim_claim_type), ("claim_status", "status_key", dim_status))
    out = raw.select("_raw_row_id", *[F.col(label) for label, _, _ in specs],
                     *[parse_int(trim_ws(key)).alias(f"_{key}") for _, key, _ in specs])
    for label, key, dim in specs:
        lookup = dim.select(F.col(key).alias(f"_{key}"), F.col(label).alias(f"_dim_{label}"))
        out = out.join(lookup, f"_{key}", "left")
    return out.select("_raw_row_id", *[F.coalesce(F.col(f"_dim_{label}"), F.col(label)).alias(label)
                                       for label, _, _ in specs])


def encode_keys(raw: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys for seven labels by exact label match; unmatched labels give null."""
    specs = (("product", "product_key", "dim_product"), ("region", "region_key", "dim_region"),
             ("claim_type", "claim_type_key", "dim_claim_type"), ("channel", "channel_key", "dim_channel"),
             ("claim_status", "status_key", "dim_status"), ("severity_band", "severity_key", "dim_severity"),
             ("risk_band", "risk_key", "dim_risk"))
    out = raw.select("_raw_row_id", *[F.col(label).alias(f"_l_{label}") for label, _, _ in specs])
    for label, key, dim_name in specs:
        lookup = dims[dim_name].select(F.col(label).alias(f"_l_{label}"), F.col(key).cast("int").alias(key))
        out = out.join(lookup, f"_l_{label}", "left")
    return out.select("_raw_row_id", *[F.col(key) for _, key, _ in specs])


def date_keys_and_durations(raw: DataFrame) -> DataFrame:
    """Integer date keys, stage durations and lifecycle stage of each raw row."""
    from claimscope.functions.parse import parse_date
    from claimscope.functions.rules import date_key

    d = {c: parse_date(c) for c in ("loss_date", "report_date", "assignment_date",
                                    "assessment_date", "decision_date", "settlement_date")}
    return raw.select(
        "_raw_row_id",
        date_key(d["loss_date"]).alias("loss_date_key"),
        date_key(d["report_date"]).alias("report_date_key"),
        F.coalesce(date_key(d["settlement_date"]), F.lit(0)).alias("settlement_date_key"),
        F.datediff(d["assignment_date"], d["report_date"]).alias("assignment_days"),
        F.datediff(d["assessment_date"], d["assignment_date"]).alias("assessment_days"),
        F.datediff(d["decision_date"], d["assessment_date"]).alias("decision_days"),
        F.col("claim_status").alias("lifecycle_stage"))


def stage_clean(fact: DataFrame) -> DataFrame:
    """Reporting stage of the fact: positive amount, non-negative incurred and ordered
    dates, then one row per claim, with the reporting delay recomputed."""
    kept = fact.where((F.col("claim_amount") > 0) & (F.col("total_incurred") >= 0)
                      & (F.col("report_date") >= F.col("loss_date")))
    return distinct_claims(kept).select(
        "claim_id", "policy_id", "loss_date", "report_date", "claim_amount", "paid_amount",
        "reserve_amount", "total_incurred",
        F.datediff("report_date", "loss_date").cast("int").alias("reporting_delay_check"))


def raw_in_order(raw: DataFrame) -> DataFrame:
    """The raw columns in extract order."""
    return raw.select(*[F.col(c) for c in RAW_COLUMNS])


def resolution_log(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every change that the manifest makes to the extract, with the cell before and after.

    One row per removed raw row, and one per corrected cell of the rows that stay.
    The entry with the highest seed id describes the change. Entries for raw rows
    that do not exist are left out.
    """
    def latest(entries: DataFrame, *keys: str) -> DataFrame:
        fields = [c for c in ("column_name", "issue_type", "severity", "resolution", "corrected_value") if c not in keys]
        return entries.groupBy(*keys).agg(F.max(F.struct("seed_id", *fields)).alias("_e")).select(*keys, "_e.*")

    is_copy = F.col("issue_type") == DUPLICATE_ROW
    removed = latest(manifest.where(is_copy), "raw_row_id").withColumn("corrected_value", F.lit(BLANK_SENTINEL))
    corrected = latest(manifest.where(~is_copy), "raw_row_id", "column_name").join(removed, "raw_row_id", "left_anti")
    changes = removed.withColumn("action", F.lit("remove")).unionByName(corrected.withColumn("action", F.lit("correct")))
    before = F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"r.`{c}`").cast("string")) for c in raw.columns])
    return changes.join(raw.alias("r"), F.col("raw_row_id") == F.col("r._raw_row_id")).select(
        "raw_row_id", "column_name", "action", "seed_id", F.col("r.claim_id").alias("claim_id"), "issue_type", "severity",
        before.alias("value_before"), F.nullif("corrected_value", F.lit(BLANK_SENTINEL)).alias("value_after"), "resolution")
