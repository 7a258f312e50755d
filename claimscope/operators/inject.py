"""Controlled corruption of a clean claims table, to score the detection rules.

Rows are chosen by a seeded hash of the claim id, so the choice is stable,
needs no sampling pass, and spreads evenly over partitions: a row whose hash
bucket falls below ``rate_per_mille`` gets exactly one defect, picked from the
bucket, so corrupted rows are disjoint. Every change is reported as a manifest
row with the bad value and the value that repairs it, the same shape as the
delivered defect manifest, so validation, repair and detection can be checked
against a known truth.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.dedupe import distinct_claims
from claimscope.operators.measures import attach
from claimscope.operators.ranking import global_position
from claimscope.schemas import AS_OF, BLANK_SENTINEL, RAW_COLUMNS, ROW_REMOVED_SENTINEL

# Injected defects in bucket order: issue type, column, severity, resolution text.
INJECTED_DEFECTS = (
    ("Missing Region", "region", "High", "Region label restored from its key"),
    ("Missing Claim Amount", "claim_amount", "Critical", "Claim amount restored from the source record"),
    ("Negative Claim Amount", "claim_amount", "Critical", "Sign of the claim amount corrected"),
    ("Blank Channel", "channel", "Medium", "Channel label restored from its key"),
    ("Inconsistent Region Naming", "region", "Medium", "Region spelling mapped to the region name"),
    ("Inconsistent Claim Status", "claim_status", "Medium", "Status text mapped to the status vocabulary"),
    ("Incorrect Date Ordering", "report_date", "Critical", "Report date restored to its original value"),
    ("Future Settlement Date", "settlement_date", "Critical", "Settlement date restored to its original value"),
    ("Whitespace", "channel", "Low", "Edge spaces removed from the channel label"),
    ("Mixed Capitalization", "claim_type", "Low", "Claim type capitalisation standardised"),
    ("Invalid Claim Type", "claim_type", "High", "Claim type restored from its key"),
    ("Duplicate Row", "claim_id", "High", "Later copy of a loaded row removed"),
)

# A claim type outside the vocabulary that matches no member in any case.
UNKNOWN_CLAIM_TYPE = "Unclassified Peril"


def raw_form(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact as a raw extract: one text row per claim with labels and a raw row number."""
    claims = distinct_claims(fact)
    for dim, key, label in (("dim_product", "product_key", "product"), ("dim_region", "region_key", "region"),
                            ("dim_claim_type", "claim_type_key", "claim_type"),
                            ("dim_handler", "handler_key", "handler"), ("dim_channel", "channel_key", "channel"),
                            ("dim_supplier", "supplier_key", "supplier"),
                            ("dim_status", "status_key", "claim_status"),
                            ("dim_severity", "severity_key", "severity_band"), ("dim_risk", "risk_key", "risk_band")):
        claims = attach(claims, dims[dim], key, [label])
    numbered = global_position(claims, [F.col("claim_id").asc_nulls_first()], "_raw_row_id")
    return numbered.select(F.col("_raw_row_id").cast("long"),
                           *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[1:]])


def _bucket(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col("claim_id"), F.lit(seed)), F.lit(1000))


def inject_defects(raw: DataFrame, seed: int = 20260831, rate_per_mille: int = 36,
                   as_of: _dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Corrupt disjoint rows of a raw-form claims table; return (corrupted, manifest).

    ``rate_per_mille`` rows in a thousand are hit, spread evenly over the twelve
    defect types. A row whose cell cannot carry its defect (for example a missing
    region to respell) is left unchanged and not listed.
    """
    per_type = max(rate_per_mille // len(INJECTED_DEFECTS), 1)
    bucket = _bucket(seed)
    rule = F.when(bucket < per_type * len(INJECTED_DEFECTS), (bucket / per_type).cast("int"))
    shift = F.pmod(F.xxhash64(F.col("claim_id"), F.lit(seed + 1)), F.lit(90)).cast("int")
    tagged = raw.withColumn("_rule", rule).withColumn("_shift", shift)

    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")

    amount = F.col("claim_amount").try_cast("decimal(18,2)")
    loss = F.try_to_date(F.col("loss_date"), "yyyy-MM-dd")
    bad_values = {
        0: (present("region"), F.lit("")),
        1: (present("claim_amount"), F.lit("")),
        2: (F.coalesce(amount > 0, F.lit(False)), F.concat(F.lit("-"), F.col("claim_amount"))),
        3: (present("channel"), F.lit("")),
        4: (present("region") & (F.upper("region") != F.col("region")), F.upper("region")),
        5: (present("claim_status") & (F.upper("claim_status") != F.col("claim_status")), F.upper("claim_status")),
        6: (loss.isNotNull() & present("report_date"),
            F.date_format(F.date_sub(loss, 1 + F.pmod(F.col("_shift"), F.lit(5))), "yyyy-MM-dd")),
        7: (F.lit(True), F.date_format(F.date_add(F.lit(as_of), 1 + F.col("_shift")), "yyyy-MM-dd")),
        8: (present("channel"), F.concat(F.lit("  "), F.col("channel"), F.lit(" "))),
        9: (present("claim_type") & (F.lower("claim_type") != F.col("claim_type")), F.lower("claim_type")),
        10: (present("claim_type"), F.lit(UNKNOWN_CLAIM_TYPE)),
    }
    applies = F.lit(False)
    for index, (ok, _) in bad_values.items():
        applies = F.when(F.col("_rule") == index, ok).otherwise(applies)
    tagged = tagged.withColumn("_applies", F.coalesce(applies, F.lit(False)))
    hit = F.col("_applies")

    corrupted_cols = []
    for c in RAW_COLUMNS:
        value = F.col(c)
        for index, (_, bad) in bad_values.items():
            if INJECTED_DEFECTS[index][1] == c:
                value = F.when(hit & (F.col("_rule") == index), bad).otherwise(value)
        corrupted_cols.append(value.alias(c))
    cells = tagged.select(*corrupted_cols, "_rule", "_applies",
                          *[F.col(c).alias(f"_orig_{c}") for c in
                            ("region", "claim_amount", "channel", "claim_status", "report_date",
                             "settlement_date", "claim_type")])
    n = raw.agg(F.max("_raw_row_id").alias("_max_id"))
    duplicate_rule = len(INJECTED_DEFECTS) - 1
    copies = (raw.withColumn("_rule", rule).where(F.col("_rule") == duplicate_rule)
              .crossJoin(F.broadcast(n))
              .withColumn("_raw_row_id", F.col("_raw_row_id") + F.col("_max_id")).select(*RAW_COLUMNS))
    corrupted = cells.select(*RAW_COLUMNS).unionByName(copies)

    def as_listed(c: Column) -> Column:
        return F.when(c.isNull() | (c == ""), F.lit(BLANK_SENTINEL)).otherwise(c)

    listed = []
    for index, (issue_type, column, severity, resolution) in enumerate(INJECTED_DEFECTS[:-1]):
        rows = cells.where((F.col("_rule") == index) & hit).select(
            F.col("_raw_row_id").alias("raw_row_id"), "claim_id", F.lit(column).alias("column_name"),
            F.lit(issue_type).alias("issue_type"), F.lit(severity).alias("severity"),
            as_listed(F.col(column)).alias("original_value"),
            as_listed(F.col(f"_orig_{column}")).alias("corrected_value"), F.lit(resolution).alias("resolution"))
        listed.append(rows)
    issue_type, column, severity, resolution = INJECTED_DEFECTS[-1]
    listed.append(copies.select(
        F.col("_raw_row_id").alias("raw_row_id"), "claim_id", F.lit(column).alias("column_name"),
        F.lit(issue_type).alias("issue_type"), F.lit(severity).alias("severity"),
        F.col("claim_id").alias("original_value"), F.lit(ROW_REMOVED_SENTINEL).alias("corrected_value"),
        F.lit(resolution).alias("resolution")))
    manifest = listed[0]
    for part in listed[1:]:
        manifest = manifest.unionByName(part)
    numbered = global_position(manifest, [F.col("raw_row_id").asc_nulls_first(),
                                          F.col("column_name").asc_nulls_first()], "_seed")
    manifest = numbered.select(F.format_string("SEED-%09d", F.col("_seed")).alias("seed_id"), "raw_row_id",
                               "claim_id", "column_name", "issue_type", "severity", "original_value",
                               "corrected_value", "resolution")
    return corrupted, manifest
