"""Audits of whole tables: inferred column types, content fingerprints, column
profiles and a scan of free text for sensitive content.

Each is a single aggregate over the table (partial per task, merged once), with
one output row per column produced by ``inline`` on the one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions.text import WS

# Model types that override inference: milestone dates, money, score and ratios.
TYPE_OVERRIDES = {
    "loss_date": "dateTime", "report_date": "dateTime", "assignment_date": "dateTime",
    "assessment_date": "dateTime", "decision_date": "dateTime", "settlement_date": "dateTime",
    "claim_amount": "decimal", "approved_amount": "decimal", "paid_amount": "decimal",
    "reserve_amount": "decimal", "total_incurred": "decimal",
    "fraud_risk_score": "double", "risk_rank_percentile": "double", "settlement_days": "double",
}

INTEGER_TEXT = r"^[-+]?[0-9]+\z"
NUMBER_TEXT = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
BOOLEAN_TEXT = r"^(?i)(true|false)\z"


def infer_column_types(df: DataFrame, overrides: dict | None = None) -> DataFrame:
    """A model type per column from all of its values; overrides win.

    int64 when every value is an integer and none is null or empty; double when
    every non-empty value is a number; boolean when every non-empty value is
    true or false in any case; otherwise string. Non-text columns keep their kind.

    Text columns are unpivoted to (column, value) pairs and counted per column,
    which keeps the expression small however wide the table is.
    """
    overrides = TYPE_OVERRIDES if overrides is None else overrides
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    text = [name for name, kind in kinds.items() if kind == "string"]
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
                               for c in text]))
    value = F.col("value")
    present = value.isNotNull() & (value != "")
    counts = df.select(pairs).groupBy("column_name").agg(
        F.count_if(present).alias("n"),
        F.count_if(~F.coalesce(present, F.lit(False))).alias("empty"),
        F.count_if(present & ~value.rlike(INTEGER_TEXT)).alias("notint"),
        F.count_if(present & ~value.rlike(NUMBER_TEXT)).alias("notnum"),
        F.count_if(present & ~value.rlike(BOOLEAN_TEXT)).alias("notbool"))
    from_text = counts.select("column_name", (
        F.when(F.col("n") == 0, "string")
        .when((F.col("notint") == 0) & (F.col("empty") == 0), "int64")
        .when(F.col("notnum") == 0, "double")
        .when(F.col("notbool") == 0, "boolean")
        .otherwise("string")).alias("inferred_type"))

    def fixed(kind: str) -> str:
        if kind in ("long", "integer", "short", "byte"):
            return "int64"
        if kind in ("double", "float", "decimal"):
            return "double"
        return "boolean" if kind == "boolean" else "string"

    spark = df.sparkSession
    fixed_rows = [(name, fixed(kind)) for name, kind in kinds.items() if kind != "string"]
    fixed_df = spark.createDataFrame(fixed_rows, "column_name string, inferred_type string")
    inferred = from_text.unionByName(fixed_df)
    if overrides:
        override_df = spark.createDataFrame(list(overrides.items()), "column_name string, override string")
        inferred = inferred.join(F.broadcast(override_df), "column_name", "left").select(
            "column_name", F.coalesce("override", "inferred_type").alias("inferred_type"))
    return inferred


def _row_text(df: DataFrame) -> F.Column:
    """Canonical text of a row: JSON with every field, nulls written as null."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})


def fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free digest of the multiset of rows.

    Each row's canonical text is hashed with SHA-256; four 60-bit slices of the
    hash are summed exactly over all rows (sums are order-free and count repeats),
    and the count and sums are hashed once more into the digest.
    """
    digest = F.sha2(_row_text(df), 256)
    slices = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    hashed = df.select(*[s.alias(f"_h{i}") for i, s in enumerate(slices)])
    sums = hashed.agg(F.count(F.lit(1)).alias("row_count"),
                      *[F.coalesce(F.sum(f"_h{i}"), F.lit(0)).alias(f"_s{i}") for i in range(4)])
    text = F.concat_ws(":", F.col("row_count").cast("string"), *[F.col(f"_s{i}").cast("string") for i in range(4)])
    return sums.select(F.col("row_count").cast("bigint"), F.sha2(text, 256).alias("fingerprint"))


def column_profile(df: DataFrame, key: str = "claim_id") -> DataFrame:
    """Per column: type name, the value on the row with the smallest ``key`` where it
    is set, the null count and whether nulls occur."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        keyed = F.when(c.isNotNull() & F.col(key).isNotNull(), F.struct(F.col(key).alias("k"),
                                                                        c.cast("string").alias("v")))
        aggs += [F.min(keyed).getField("v").alias(f"{field.name}__example"),
                 F.count_if(c.isNull()).alias(f"{field.name}__nulls")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"`{f.name}__example`").alias("example"),
                        F.col(f"`{f.name}__nulls`").cast("bigint").alias("null_count"),
                        (F.col(f"`{f.name}__nulls`") > 0).alias("has_nulls"))
               for f in df.schema.fields]
    return one.select(F.inline(F.array(*entries)))


# An ASCII word boundary (Java's \b also treats non-ASCII letters as word characters).
_WORD = "[A-Za-z0-9_]"
_ASCII_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
EMAIL_PATTERN = rf"(?i){_ASCII_BOUNDARY}[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{{2,}}{_ASCII_BOUNDARY}"
USER_PATH_PATTERN = r"(?i)[A-Z]:\\Users\\[^\\" + WS[1:-1] + "]+"
SECRET_PATTERN = r"ghp_[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}|sk-[A-Za-z0-9]{20,}"
DEFAULT_TERMS = ("password", "confidential")


def scan_sensitive(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   terms=DEFAULT_TERMS) -> DataFrame:
    """Flag documents holding a listed term (any case), an e-mail address, a Windows
    user-profile path or a token-shaped secret; only flagged documents are returned."""
    text = F.col(text_col)
    lowered = F.lower(text)
    has_term = F.lit(False)
    for term in terms:
        has_term = has_term | lowered.contains(term.lower())
    # Cheap substring tests decide first; the regular expressions run only on candidates.
    email = F.when(text.contains("@"), text.rlike(EMAIL_PATTERN)).otherwise(F.lit(False))
    user_path = F.when(lowered.contains(":\\users\\"), text.rlike(USER_PATH_PATTERN)).otherwise(F.lit(False))
    secret = F.when(text.contains("ghp_") | text.contains("github_pat_") | text.contains("sk-"),
                    text.rlike(SECRET_PATTERN)).otherwise(F.lit(False))
    flags = docs.where(text.isNotNull()).select(
        F.col(id_col), has_term.alias("has_term"), email.alias("has_email"),
        user_path.alias("has_user_path"), secret.alias("has_secret"))
    return flags.where(F.col("has_term") | F.col("has_email") | F.col("has_user_path") | F.col("has_secret"))
