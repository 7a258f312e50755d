"""Data-quality rules over the raw extract and the published fact.

Row rules are Column predicates, so detection over a whole extract is one scan
with an ``explode`` of the rules that hold, and the same predicates serve the
streaming jobs. Only the duplicate rule needs other rows: the lowest raw row
number per claim id comes from a partial aggregate joined back on the claim id.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.parse import ANY_NUMBER, parse_date
from claimscope.functions.text import has_edge_ws, is_blank, normalize_text, trim_ws
from claimscope.operators.ranking import global_position
from claimscope.schemas import AS_OF, CLAIM_TYPES, KEY_COLUMNS, KEY_DIMENSIONS

MAX_VOCABULARY = 10000

# Row rules in detection order and the raw column each one tests.
DEFECT_RULES = (
    ("Missing Region", "region"),
    ("Missing Claim Amount", "claim_amount"),
    ("Negative Claim Amount", "claim_amount"),
    ("Blank Channel", "channel"),
    ("Inconsistent Region Naming", "region"),
    ("Inconsistent Claim Status", "claim_status"),
    ("Incorrect Date Ordering", "report_date"),
    ("Future Settlement Date", "settlement_date"),
    ("Whitespace", "channel"),
    ("Mixed Capitalization", "claim_type"),
    ("Invalid Claim Type", "claim_type"),
)


class Vocabulary:
    """The controlled labels of regions, statuses and claim types, taken from the
    dimension tables (small, fixed-size tables; their size is checked)."""

    def __init__(self, regions, statuses, claim_types):
        self.regions = tuple(regions)
        self.statuses = tuple(statuses)
        self.claim_types = tuple(claim_types)

    @classmethod
    def from_dimensions(cls, dim_region: DataFrame, dim_status: DataFrame,
                        dim_claim_type: DataFrame) -> "Vocabulary":
        """Collect the three vocabularies in one job, refusing unexpectedly large ones."""
        tagged = (dim_region.select(F.lit("region").alias("kind"), F.col("region").alias("label"))
                  .unionByName(dim_status.select(F.lit("status").alias("kind"), F.col("claim_status").alias("label")))
                  .unionByName(dim_claim_type.select(F.lit("claim_type").alias("kind"),
                                                     F.col("claim_type").alias("label")))
                  .where(F.col("label").isNotNull()).distinct())
        rows = tagged.limit(3 * MAX_VOCABULARY + 1).collect()
        if len(rows) > 3 * MAX_VOCABULARY:
            raise ValueError(f"vocabularies have more than {MAX_VOCABULARY} members each")
        by_kind = {"region": [], "status": [], "claim_type": []}
        for r in rows:
            by_kind[r.kind].append(r.label)
        return cls(sorted(by_kind["region"]), sorted(by_kind["status"]), sorted(by_kind["claim_type"]))


def _number(c: Column) -> Column:
    """A number from text with edge white space ignored; null when not a number."""
    t = trim_ws(c)
    return F.when(t.rlike(ANY_NUMBER), t.try_cast("double"))


def _in(c: Column, values) -> Column:
    return F.coalesce(c.isin(*values), F.lit(False))


def _mixed_case(c: Column, values) -> Column:
    lowered = [v.lower() for v in values]
    return ~_in(c, values) & _in(F.lower(c), lowered)


def rule_predicates(value: Column, loss_date: Column, vocab: Vocabulary,
                    as_of: _dt.date = AS_OF) -> dict[str, Column]:
    """Each row rule applied to one tested text cell; never null."""
    rules = {
        "Missing Region": is_blank(value),
        "Missing Claim Amount": is_blank(value),
        "Negative Claim Amount": F.coalesce(_number(value) < 0, F.lit(False)),
        "Blank Channel": is_blank(value),
        "Inconsistent Region Naming": ~is_blank(value) & ~_in(value, vocab.regions),
        "Inconsistent Claim Status": ~is_blank(value) & ~_in(value, vocab.statuses),
        "Incorrect Date Ordering": F.coalesce(parse_date(value) < parse_date(loss_date), F.lit(False)),
        "Future Settlement Date": F.coalesce(parse_date(value) > F.lit(as_of), F.lit(False)),
        "Whitespace": has_edge_ws(value),
        "Mixed Capitalization": _mixed_case(value, vocab.claim_types),
        "Invalid Claim Type": ~_in(value, vocab.claim_types) & ~_mixed_case(value, vocab.claim_types),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}


def row_defects(raw: DataFrame, vocab: Vocabulary, as_of: _dt.date = AS_OF) -> DataFrame:
    """The eleven row-local rules: one output row per raw row and rule that holds.

    Row-local, so usable on a stream.
    """
    entries = []
    for issue_type, column in DEFECT_RULES:
        holds = rule_predicates(F.col(column), F.col("loss_date"), vocab, as_of)[issue_type]
        entries.append(F.when(holds, F.struct(F.lit(issue_type).alias("issue_type"),
                                              F.col(column).alias("value"))))
    found = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return raw.select("_raw_row_id", "claim_id", F.explode(found).alias("_d")).select(
        "_raw_row_id", "claim_id", "_d.issue_type", "_d.value")


def duplicate_defects(raw: DataFrame) -> DataFrame:
    """Duplicate Row for every copy whose claim id also occurs on a lower raw row."""
    # An anti-join on the unique row number spreads a claim id however many rows it has.
    first = raw.where("claim_id is not null").groupBy("claim_id").agg(F.min("_raw_row_id").alias("_raw_row_id"))
    return (raw.where("claim_id is not null").select("_raw_row_id", "claim_id")
            .join(first.select("_raw_row_id"), "_raw_row_id", "left_anti")
            .select("_raw_row_id", "claim_id", F.lit("Duplicate Row").alias("issue_type"),
                    F.col("claim_id").alias("value")))


def detect_defects(raw: DataFrame, vocab: Vocabulary, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every defect of the twelve issue types on every raw row, without a manifest."""
    return row_defects(raw, vocab, as_of).unionByName(duplicate_defects(raw))


def confirm_manifest(raw: DataFrame, manifest: DataFrame, vocab: Vocabulary,
                     as_of: _dt.date = AS_OF) -> DataFrame:
    """Every manifest row with ``confirmed``: its raw row exists and its predicate holds.

    The tested cell is the column the manifest names, and an entry that names no raw
    column is not confirmed. Duplicate Row holds when the row's claim id occurs on
    more than one raw row.
    """
    copies = raw.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_copies"))
    # Carry only the cells that the manifest tests: at most one name per raw column comes back.
    is_column = F.coalesce(F.col("column_name").isin(*raw.columns), F.lit(False))
    named = {r[0] for r in manifest.where(is_column).select("column_name").distinct().collect()}
    raw_cols = [c for c in raw.columns if c != "_raw_row_id" and (c in named or c in ("claim_id", "loss_date"))]
    rows = raw.select(F.col("_raw_row_id"), *[F.col(c).cast("string").alias(f"_cell_{c}") for c in raw_cols])
    # Only listed rows are joined and carry their cells; the cell map is built after the join.
    joined = (manifest.join(rows, manifest["raw_row_id"] == rows["_raw_row_id"], "left")
              .join(copies.withColumnRenamed("claim_id", "_cell_claim_id"), "_cell_claim_id", "left"))
    cells = F.create_map(*[x for c in raw_cols for x in (F.lit(c), F.col(f"_cell_{c}"))])
    joined = joined.withColumn("_cells", cells).withColumn("_loss_date", F.col("_cell_loss_date"))
    tested = F.try_element_at(F.col("_cells"), F.col("column_name"))
    predicates = rule_predicates(tested, F.col("_loss_date"), vocab, as_of)
    holds_rule = F.lit(False)
    for issue_type, holds in predicates.items():
        holds_rule = F.when(F.col("issue_type") == issue_type, holds).otherwise(holds_rule)
    holds_rule = F.when(F.col("issue_type") == "Duplicate Row",
                     F.coalesce(F.col("_copies") > 1, F.lit(False))).otherwise(holds_rule)
    found = F.col("_raw_row_id").isNotNull()
    return joined.select(*manifest.columns, (found & is_column & holds_rule).alias("confirmed"))


def issue_log(confirmed: DataFrame) -> DataFrame:
    """Confirmed manifest rows numbered DQ-00001... in seed id order."""
    hits = confirmed.where("confirmed")
    ranked = global_position(hits, [F.col("seed_id").asc_nulls_first(),
                                    F.col("raw_row_id").asc_nulls_first()], "_pos")
    return ranked.select(F.format_string("DQ-%05d", F.col("_pos")).alias("issue_id"), "claim_id",
                         "issue_type", "severity", "original_value", "corrected_value", "resolution")


def validation_summary(raw: DataFrame, confirmed: DataFrame, issues: DataFrame) -> DataFrame:
    """One-row summary of a validation run."""
    raw_counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                         F.count_distinct("claim_id").alias("unique_claim_ids"))
    seeds = confirmed.agg(
        F.count(F.lit(1)).alias("seeded_issue_events"),
        F.array_sort(F.collect_list(F.when(~F.col("confirmed"), F.col("seed_id")))).alias("missed_seed_ids"))
    by_type = issues.groupBy("issue_type").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").alias("detected_issue_events"),
        F.coalesce(F.sum(F.when(F.col("issue_type") == "Duplicate Row", F.col("n"))), F.lit(0))
        .alias("duplicate_issue_events"),
        F.map_from_entries(F.collect_list(F.struct("issue_type", "n"))).alias("issues_by_type"))
    by_severity = issues.groupBy("severity").agg(F.count(F.lit(1)).alias("n")).agg(
        F.map_from_entries(F.collect_list(F.struct("severity", "n"))).alias("issues_by_severity"))
    one = raw_counts.crossJoin(seeds).crossJoin(by_type).crossJoin(by_severity)
    detected = F.coalesce(F.col("detected_issue_events"), F.lit(0)).cast("bigint")
    rate = F.when(F.col("seeded_issue_events") == 0, F.lit(1.0)).otherwise(
        F.bround(detected.cast("decimal(20,0)") / F.col("seeded_issue_events").cast("decimal(20,0)"), 6)
        .cast("double"))
    return one.select(
        F.col("raw_rows").cast("bigint"), F.col("unique_claim_ids").cast("bigint"),
        F.col("seeded_issue_events").cast("bigint"), detected.alias("detected_issue_events"),
        rate.alias("detection_rate"), "missed_seed_ids",
        (F.col("raw_rows") - F.col("unique_claim_ids")).cast("bigint").alias("surplus_duplicate_rows"),
        F.col("duplicate_issue_events").cast("bigint"),
        F.coalesce("issues_by_type", F.create_map().cast("map<string,bigint>")).alias("issues_by_type"),
        F.coalesce("issues_by_severity", F.create_map().cast("map<string,bigint>")).alias("issues_by_severity"))


def quarantine_rules(raw: DataFrame, vocab: Vocabulary) -> DataFrame:
    """PASS/FAIL for amount, date order and region on normalised text, and the outcome.

    Row-local, so usable on a stream.
    """
    amount = _number(F.col("claim_amount"))
    amount_rule = F.when(F.coalesce(amount > 0, F.lit(False)), "PASS").otherwise("FAIL")
    before = F.coalesce(parse_date("report_date") < parse_date("loss_date"), F.lit(False))
    date_rule = F.when(before, "FAIL").otherwise("PASS")
    region_rule = F.when(_in(normalize_text("region"), vocab.regions), "PASS").otherwise("FAIL")
    ruled = raw.select("_raw_row_id", "claim_id", amount_rule.alias("amount_rule"),
                       date_rule.alias("date_rule"), region_rule.alias("region_rule"))
    failed = (F.col("amount_rule") == "FAIL") | (F.col("date_rule") == "FAIL") | (F.col("region_rule") == "FAIL")
    return ruled.withColumn("validation_outcome", F.when(failed, "QUARANTINE").otherwise("ACCEPT"))


def gate_report(claims: DataFrame, as_of: _dt.date = AS_OF, claim_types=CLAIM_TYPES) -> DataFrame:
    """Violations of each publishing rule over typed, repaired, one-per-claim rows."""
    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "")

    counts = claims.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("claim_id").alias("_ids"),
        F.count_if(F.col("claim_amount").isNull() | (F.col("claim_amount") <= 0)).alias("nonpositive_amount"),
        F.count_if(F.coalesce(F.col("report_date") < F.col("loss_date"), F.lit(False))).alias("report_before_loss"),
        F.count_if(F.coalesce(F.col("settlement_date") > F.lit(as_of), F.lit(False))).alias("future_settlement"),
        F.count_if(missing("region") | missing("channel") | missing("claim_type") | missing("claim_status"))
        .alias("missing_labels"),
        F.count_if(~_in(F.col("claim_type"), claim_types)).alias("invalid_claim_type"))
    return counts.select(
        F.col("total_rows").cast("bigint"),
        (F.col("total_rows") - F.col("_ids")).cast("bigint").alias("duplicate_ids"),
        *[F.col(c).cast("bigint") for c in ("nonpositive_amount", "report_before_loss", "future_settlement",
                                             "missing_labels", "invalid_claim_type")])


class GateError(RuntimeError):
    """The claims break a publishing rule."""


def assert_gate(report: DataFrame) -> dict:
    row = report.first().asDict()
    broken = {k: v for k, v in row.items() if k != "total_rows" and v}
    if broken:
        raise GateError(f"publishing gate failed: {broken}")
    return row


def audit_fact(fact: DataFrame) -> DataFrame:
    """Six row checks over every fact row: rows hit and distinct claims per failing check."""
    copies = fact.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_copies"))
    rows = fact.join(copies, fact["claim_id"].eqNullSafe(copies["claim_id"]), "left").drop(copies["claim_id"])
    residual = F.abs(F.col("total_incurred") - (F.col("paid_amount") + F.col("reserve_amount")))
    checks = [
        ("MISSING_CLAIM_ID", F.col("claim_id").isNull() | (trim_ws(F.col("claim_id")) == "")),
        ("INVALID_AMOUNT", F.col("claim_amount").isNull() | (F.col("claim_amount") <= 0)),
        ("INVALID_REPORT_ORDER", F.col("report_date") < F.col("loss_date")),
        ("INVALID_SETTLEMENT_ORDER", F.col("settlement_date").isNotNull()
         & (F.col("settlement_date") < F.col("report_date"))),
        ("INCURRED_MISMATCH", residual > F.lit(Decimal("0.01"))),
        ("DUPLICATE_CLAIM", F.col("_copies") > 1),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    hits = rows.select("claim_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("issue_type"))
    return hits.groupBy("issue_type").agg(F.count(F.lit(1)).alias("issue_count"),
                                          F.count_distinct("claim_id").alias("affected_claims"))


NOT_NULL_COLUMNS = ("policy_id", "loss_date", "report_date", *KEY_COLUMNS, "claim_amount",
                    "approved_amount", "paid_amount", "reserve_amount", "total_incurred",
                    "fraud_risk_score", "fraud_referral_flag", "synthetic_fraud_target_flag",
                    "reopened_flag", "complaint_flag", "sla_target_days", "sla_met_flag",
                    "reporting_delay_days", "prior_claims_count", "policy_tenure_months",
                    "claim_complexity", "open_claim_age_days", "ingestion_batch")
FLAG_COLUMNS = ("fraud_referral_flag", "synthetic_fraud_target_flag", "reopened_flag",
                "complaint_flag", "sla_met_flag")


def check_constraints(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared fact constraint, zero counts included.

    Row rules are one aggregate; the primary key is one grouping by claim id; each
    foreign key is a left join to its (small) dimension.
    """
    def fails(rule: Column) -> Column:
        return F.count_if(F.coalesce(~rule, F.lit(False)))

    rules = [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in NOT_NULL_COLUMNS]
    rules += [
        ("check:claim_amount_positive", fails(F.col("claim_amount") > 0)),
        ("check:score_range", fails(F.col("fraud_risk_score").between(0, 100))),
        *[(f"check:flag_domain:{c}", fails(F.col(c).isin(0, 1))) for c in FLAG_COLUMNS],
        ("check:report_after_loss", fails(F.col("report_date") >= F.col("loss_date"))),
        ("check:settlement_after_report",
         fails(F.col("settlement_date").isNull() | (F.col("settlement_date") >= F.col("report_date")))),
        ("check:incurred_identity",
         fails(F.col("total_incurred") == F.col("paid_amount") + F.col("reserve_amount"))),
    ]
    for key, dim_name in KEY_DIMENSIONS.items():
        members = dims[dim_name].select(F.col(key).alias(f"_m_{key}")).distinct().withColumn(f"_in_{key}", F.lit(True))
        fact = fact.join(members, fact[key] == members[f"_m_{key}"], "left").drop(f"_m_{key}")
        rules.append((f"fk:{key}", F.count_if(F.col(key).isNotNull() & F.col(f"_in_{key}").isNull())))
    row_rules = fact.agg(*[expr.alias(name) for name, expr in rules])
    pk = (fact.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_n"))
          .agg(F.coalesce(F.sum(F.when(F.col("claim_id").isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
               .alias("pk:claim_id")))
    both = pk.crossJoin(row_rules)
    names = ["pk:claim_id"] + [name for name, _ in rules]
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(f"`{n}`").cast("bigint").alias("violations"))
        for n in names])))


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact key values, and supplier home regions, with no member in their dimension."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("int").alias("key_value"))
                                for k in KEY_COLUMNS]))
    used = (fact.select(pairs.alias("_k")).select("_k.key_column", "_k.key_value")
            .where(F.col("key_value").isNotNull())
            .groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("rows_affected")))
    members = None
    for key, dim_name in KEY_DIMENSIONS.items():
        m = dims[dim_name].select(F.lit(key).alias("key_column"), F.col(key).cast("int").alias("key_value"))
        members = m if members is None else members.unionByName(m)
    home = (dims["dim_supplier"].where(F.col("home_region_key").isNotNull())
            .groupBy(F.col("home_region_key").cast("int").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows_affected"))
            .select(F.lit("home_region_key").alias("key_column"), "key_value", "rows_affected"))
    regions = dims["dim_region"].select(F.lit("home_region_key").alias("key_column"),
                                        F.col("region_key").cast("int").alias("key_value"))
    orphans = used.join(members, ["key_column", "key_value"], "left_anti")
    orphan_homes = home.join(regions, ["key_column", "key_value"], "left_anti")
    return orphans.unionByName(orphan_homes)


def issues_in_context(issues: DataFrame, claims: DataFrame, dim_status: DataFrame,
                      dim_region: DataFrame) -> DataFrame:
    """Each confirmed issue with its claim's batch, lifecycle stage, stage group and region.

    Claims hold one row per claim id, so no issue is repeated; an issue whose claim
    is absent keeps null context.
    """
    context = claims.select("claim_id", "ingestion_batch", "lifecycle_stage", "status_key", "region_key")
    joined = issues.join(context, "claim_id", "left")
    joined = joined.join(dim_status.select("status_key", "stage_group"), "status_key", "left")
    joined = joined.join(dim_region.select("region_key", "region"), "region_key", "left")
    return joined.select("issue_id", "claim_id", "issue_type", "severity", "resolution",
                         "ingestion_batch", "lifecycle_stage", "stage_group", "region")


def data_quality_measures(issues: DataFrame, raw: DataFrame) -> DataFrame:
    """Measures per issue-type slice plus an all-issues row (issue type null).

    Counts follow the slice; the rate measures always use all issues and all raw
    rows, as a slice on issue type must not change them.
    """
    counts = [F.count(F.lit(1)).alias("detected_issues"), F.count_distinct("claim_id").alias("invalid_rows")]
    per_slice = issues.where("issue_type is not null").groupBy("issue_type").agg(*counts)
    # An aggregate without keys has its row even when there are no issues.
    per_slice = per_slice.unionByName(issues.agg(F.lit(None).cast("string").alias("issue_type"), *counts))

    def n(*types):
        return F.count_if(F.col("issue_type").isin(*types))

    overall = issues.agg(
        n("Duplicate Row").alias("_dup"), n("Missing Region").alias("_region"),
        n("Missing Claim Amount", "Negative Claim Amount").alias("invalid_amount_count"),
        n("Incorrect Date Ordering", "Future Settlement Date").alias("invalid_date_count"),
        n("Missing Region", "Missing Claim Amount", "Blank Channel").alias("_incomplete"))
    rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    both = per_slice.crossJoin(overall).crossJoin(rows)
    def ratio_(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    return both.select(
        "issue_type",
        F.col("detected_issues").cast("bigint"), F.col("invalid_rows").cast("bigint"),
        F.col("raw_rows").cast("bigint"),
        ratio_(F.col("_dup"), F.col("raw_rows")).alias("duplicate_rate"),
        ratio_(F.col("_region"), F.col("raw_rows")).alias("missing_region_rate"),
        F.col("invalid_amount_count").cast("bigint"), F.col("invalid_date_count").cast("bigint"),
        (F.lit(1.0) - ratio_(F.col("_incomplete"), F.col("raw_rows") * 3)).alias("completeness"),
        (F.lit(1.0) - ratio_(F.col("detected_issues"), F.col("raw_rows"))).alias("data_quality_score"))
