"""The model's named measures and a general ``summarize`` over the claims star.

Each measure is an aggregate ``Column`` over one row per claim carrying its
dimension labels (see :func:`claimscope.operators.pages.labelled_claims`).
``summarize`` evaluates any set of them by any attributes under any filter in
one ``groupBy``: slicers are plain predicates (OR within one slicer, AND across
slicers), and measures that keep their own filter are conditional aggregates.
Handler indices compare each group with the same measures over the claims of all
handlers: other groupings and slicers stay, those on handlers are lifted.

Time-intelligence measures (to-date, prior year, rolling) live in
:mod:`claimscope.operators.periods`, the data-quality measures in
:func:`claimscope.operators.quality.data_quality_measures` and the executive
statements in :func:`claimscope.operators.periods.executive_attention`.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions.rules import is_large_loss
from claimscope.operators.measures import ratio
from claimscope.operators.review import balanced_score


def _n() -> Column:
    return F.count(F.lit(1))


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _open() -> Column:
    return F.col("open_status_flag") == 1


def _mean(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return ratio(F.sum(c), F.count(c))


def _selected(capacity: int) -> Column:
    threshold = F.lit(Decimal(100 - int(capacity)) / Decimal(100)).cast("decimal(12,6)")
    return F.col("risk_rank_percentile").cast("decimal(12,6)") > threshold


def base_measures(capacity: int = 10) -> dict[str, Column]:
    """Aggregate measures by their model names, as Columns over labelled claims."""
    selected = _count(_selected(capacity))
    captured = F.sum(F.when(_selected(capacity), F.col("synthetic_fraud_target_flag")))
    targets = F.sum("synthetic_fraud_target_flag")
    precision = ratio(captured, selected)
    handlers = F.count_distinct("handler_key")
    base_rate = ratio(targets, _n())
    return {
        "Total Claims": _n(),
        "Open Claims": _count(_open()),
        "Settled Claims": _count(F.col("status_key") == 7),
        "Rejected Claims": _count(F.col("status_key") == 8),
        "Claims per Policy": ratio(_n(), F.count_distinct("policy_id")),
        "Total Claim Amount": F.sum("claim_amount"),
        "Total Approved": F.sum("approved_amount"),
        "Total Paid": F.sum("paid_amount"),
        "Outstanding Reserve": F.sum("reserve_amount"),
        "Total Incurred": F.sum("total_incurred"),
        "Average Severity": _mean("claim_amount"),
        "Median Severity": F.median(F.col("claim_amount").cast("double")),
        "P90 Severity": F.percentile(F.col("claim_amount").cast("double"), 0.9),
        "Average Settlement Days": _mean("settlement_days"),
        "Median Settlement Days": F.median(F.col("settlement_days").cast("double")),
        "90th Percentile Settlement Days": F.percentile(F.col("settlement_days").cast("double"), 0.9),
        "SLA Compliance %": ratio(F.sum("sla_met_flag"), _n()),
        "Reopen Rate %": ratio(F.sum("reopened_flag"), _n()),
        "Complaint Rate %": ratio(F.sum("complaint_flag"), _n()),
        "Fraud Referral Rate %": ratio(F.sum("fraud_referral_flag"), _n()),
        "High Risk Claims": _count(F.col("risk_key") >= 3),
        "High Risk Claims %": ratio(_count(F.col("risk_key") >= 3), _n()),
        "Active Handlers": handlers,
        "Claims Per Handler": ratio(_n(), handlers),
        "Open Claims Per Handler": ratio(_count(_open()), handlers),
        "Average Reporting Delay": _mean("reporting_delay_days"),
        "Average Open Age": _mean(F.when(_open(), F.col("open_claim_age_days"))),
        "Large Loss Count": _count(is_large_loss("claim_amount")),
        "Large Loss Exposure": F.coalesce(F.sum(F.when(is_large_loss("claim_amount"), F.col("total_incurred"))),
                                          F.lit(0)),
        "30+ Day Open Claims": _count(_open() & (F.col("open_claim_age_days") >= 30)),
        "60+ Day Open Claims": _count(_open() & (F.col("open_claim_age_days") >= 60)),
        "Backlog %": ratio(_count(_open() & (F.col("open_claim_age_days") >= 30)), _count(_open())),
        "Awaiting Documents Claims": _count(F.col("status_key") == 3),
        "Awaiting Supplier Claims": _count(F.col("status_key") == 4),
        "Under Investigation Claims": _count(F.col("status_key") == 5),
        "Reserve per Open Claim": ratio(F.sum("reserve_amount"), _count(_open())),
        "Investigation Capacity %": F.lit(capacity / 100.0),
        "Claims Selected for Review": selected,
        "Review Workload": selected,
        "Synthetic Targets Captured": captured,
        "Synthetic Target Events": targets,
        "Review Precision": precision,
        "Synthetic Target Recall": ratio(captured, targets),
        "Non-Target Review Rate": F.lit(1.0) - precision,
        "Base Synthetic Target Rate": base_rate,
        "Lift vs Random Review": F.try_divide(precision, base_rate),
        "Selected Metric Value": F.sum("total_incurred"),
    }


# Handler indices: a group's value of a measure over the value for all handlers.
HANDLER_INDEX_PARTS = {
    "Handler Throughput Index": "Claims Per Handler",
    "Handler Service Index": "SLA Compliance %",
    "Handler Quality Index": "_quality",
    "Handler Complexity Index": "Average Severity",
}


#: Attributes of a handler; the baseline of the handler indices ignores them
HANDLER_COLUMNS = ("handler_key", "handler", "team", "experience_band", "monthly_capacity")


def _quality() -> Column:
    return F.lit(1.0) - ratio(F.sum("reopened_flag"), _n()) - ratio(F.sum("complaint_flag"), _n())


def summarize(claims: DataFrame, measures: list[str], by: list[str] | None = None,
              where: Column | None = None, capacity: int = 10, handlers: Column | None = None) -> DataFrame:
    """Measures by attributes under a filter, one row per group (one row with no ``by``).

    ``claims`` holds one row per claim with its labels. ``handlers`` is a further
    filter for slicers on handlers. Handler indices and the balanced effectiveness
    score compare each group with the claims of all handlers under ``where`` that
    share the group's other attributes.
    """
    by = list(by or [])
    of_all = claims.where(where) if where is not None else claims
    rows = of_all.where(handlers) if handlers is not None else of_all
    catalogue = base_measures(capacity)
    needs_baseline = any(m in HANDLER_INDEX_PARTS or m == "Balanced Effectiveness Score" for m in measures)
    parts = {name: catalogue[name] for name in catalogue if name in measures}
    if needs_baseline:
        for part in ("Claims Per Handler", "SLA Compliance %", "Average Severity"):
            parts[part] = catalogue[part]
        parts["_quality"] = _quality()
    unknown = [m for m in measures if m not in catalogue and m not in HANDLER_INDEX_PARTS
               and m != "Balanced Effectiveness Score"]
    if unknown:
        raise KeyError(f"unknown measures: {unknown}")
    exprs = [v.alias(k) for k, v in parts.items()]
    grouped = rows.groupBy(*by).agg(*exprs) if by else rows.agg(*exprs)
    if needs_baseline:
        base_parts = ("Claims Per Handler", "SLA Compliance %", "Average Severity", "_quality")
        kept = [c for c in by if c not in HANDLER_COLUMNS]
        totals = [parts[p].alias(f"_all_{p}") for p in base_parts]
        if kept:
            baseline = of_all.groupBy(*[F.col(c).alias(f"_of_{c}") for c in kept]).agg(*totals)
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in kept])
            grouped = grouped.join(baseline, same, "left")
        else:
            grouped = grouped.crossJoin(F.broadcast(of_all.agg(*totals)))
        for name, part in HANDLER_INDEX_PARTS.items():
            grouped = grouped.withColumn(name, F.try_divide(F.col(f"`{part}`"), F.col(f"`_all_{part}`")))
        grouped = grouped.withColumn("Balanced Effectiveness Score", balanced_score(
            *[F.col(f"`{n}`") for n in HANDLER_INDEX_PARTS]))
    return grouped.select(*by, *[F.col(f"`{m}`").alias(m) for m in measures])


def model_measures(claims: DataFrame, capacity: int = 10) -> DataFrame:
    """Every aggregate measure of the model over all claims, as (measure, value) rows.

    One aggregate over the claims, plus the severity quantiles from a distributed
    exact sort (a portfolio-wide value map of amounts would not fit one task).
    Handler indices over all claims compare the portfolio with itself and so are 1
    whenever defined.
    """
    from claimscope.operators.measures import exact_quantiles

    quantiles = ("Median Severity", "P90 Severity")
    names = list(base_measures(capacity)) + list(HANDLER_INDEX_PARTS) + ["Balanced Effectiveness Score"]
    wide = summarize(claims, [n for n in names if n not in quantiles], capacity=capacity)
    severity = exact_quantiles(claims, "claim_amount", [0.5, 0.9], [], list(quantiles))
    wide = wide.crossJoin(severity)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(f"`{n}`").cast("double").alias("value")) for n in names])))
