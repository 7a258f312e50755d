"""Star-schema lookups: dimension attributes on claims and report slicer choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.dedupe import distinct_claims, one_row_per
from claimscope.operators.measures import attach
from claimscope.sources.calendar import month_spine

# Attributes taken from each dimension, in output order.
DIMENSION_ATTRIBUTES = (
    ("dim_product", "product_key", ("product",)),
    ("dim_region", "region_key", ("region", "operating_zone")),
    ("dim_claim_type", "claim_type_key", ("claim_type", "cause_group")),
    ("dim_handler", "handler_key", ("handler", "team")),
    ("dim_channel", "channel_key", ("channel",)),
    ("dim_supplier", "supplier_key", ("supplier", "supplier_type")),
    ("dim_status", "status_key", ("claim_status", "stage_group", "open_status_flag")),
    ("dim_severity", "severity_key", ("severity_band",)),
    ("dim_risk", "risk_key", ("risk_band",)),
)


def with_dimensions(claims: DataFrame, dims: dict[str, DataFrame],
                    attributes=DIMENSION_ATTRIBUTES) -> DataFrame:
    """Left-join the listed attributes of every dimension; unmatched keys keep the claim."""
    out = claims
    for name, key, cols in attributes:
        out = attach(out, dims[name], key, list(cols))
    return out


def claims_with_dimensions(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    claims = distinct_claims(fact)
    columns = [c for _, _, cols in DIMENSION_ATTRIBUTES for c in cols]
    return with_dimensions(claims, dims).select("claim_id", *columns)


def slicer_values(spark: SparkSession, dim_product: DataFrame, dim_region: DataFrame,
                  dim_risk: DataFrame) -> DataFrame:
    """The choices of the month, product, region and risk-band slicers in display order."""
    months = month_spine(spark).select(
        F.lit("month").alias("slicer"), F.col("year_month").alias("member"),
        (F.year("month_start") * 100 + F.month("month_start")).cast("int").alias("sort_order"))
    products = dim_product.select(F.lit("product").alias("slicer"), F.col("product").alias("member"),
                                  F.col("product_key").cast("int").alias("sort_order"))
    regions = dim_region.select(F.lit("region").alias("slicer"), F.col("region").alias("member"),
                                F.col("region_key").cast("int").alias("sort_order"))
    bands = dim_risk.select(F.lit("risk_band").alias("slicer"), F.col("risk_band").alias("member"),
                            F.col("risk_order").cast("int").alias("sort_order"))
    choices = months.unionByName(products).unionByName(regions).unionByName(bands)
    return one_row_per(choices, ["slicer", "member"]).orderBy("slicer", "sort_order", "member")
