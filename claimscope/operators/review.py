"""Risk review queue, capacity scenarios and handler effectiveness.

Two queue definitions coexist on purpose. The ranked queue orders every claim by
score, then amount, then claim id, and selects the first ceil(n x c / 100)
positions at capacity c. The percentile queue selects claims whose stored
portfolio percentile lies strictly above 1 - c / 100 and is never re-ranked
within a slice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.dedupe import distinct_claims
from claimscope.operators.measures import attach, ratio
from claimscope.operators.ranking import global_position
from claimscope.schemas import CAPACITIES

def queue_order() -> list:
    """Score descending, amount descending with nulls last, claim id ascending."""
    return [F.col("fraud_risk_score").desc_nulls_last(), F.col("claim_amount").desc_nulls_last(),
            F.col("claim_id").asc_nulls_last()]


def _queue(fact: DataFrame, *others: str) -> DataFrame:
    claims = distinct_claims(fact).select("claim_id", "fraud_risk_score", "claim_amount",
                                          "synthetic_fraud_target_flag", *others)
    ranked = global_position(claims, queue_order(), "queue_position")
    total = ranked.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.crossJoin(F.broadcast(total))


def _selected_count(c: int) -> F.Column:
    """ceil(n x c / 100) in integer arithmetic."""
    return F.expr(f"(_n * {int(c)} + 99) div 100")


def global_risk_rank(fact: DataFrame) -> DataFrame:
    """Exact queue position and percent rank of every claim over the whole portfolio."""
    claims = distinct_claims(fact).select("claim_id", "fraud_risk_score", "claim_amount")
    queued = global_position(claims, queue_order(), "queue_position")
    by_score = global_position(queued, [F.col("fraud_risk_score").desc_nulls_last(),
                                        F.col("claim_id").asc_nulls_last()], "_p")
    total = by_score.agg(F.count(F.lit(1)).alias("_n"))
    rank = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(
        F.try_divide((F.col("_p") - 1).cast("double"), (F.col("_n") - 1).cast("double")))
    return by_score.crossJoin(F.broadcast(total)).select(
        "claim_id", "queue_position", rank.alias("risk_rank"))


def review_queue(fact: DataFrame, capacities=CAPACITIES) -> DataFrame:
    """One row per capacity and claim with its queue position and selection flag."""
    queue = _queue(fact)
    caps = F.explode(F.array(*[F.lit(int(c)) for c in capacities])).alias("capacity_pct")
    exploded = queue.select("*", caps)
    limit = F.expr("(_n * capacity_pct + 99) div 100")
    return exploded.select(
        F.col("capacity_pct").cast("int"), "claim_id", "fraud_risk_score", "queue_position",
        "synthetic_fraud_target_flag",
        (F.col("queue_position") <= limit).cast("int").alias("selected_for_review"))


def capacity_scenarios(fact: DataFrame, capacities=CAPACITIES) -> DataFrame:
    """Selected, captured, precision, recall, non-target rate and lift per capacity.

    One aggregate over the ranked claims with a conditional sum per capacity;
    the queue is never multiplied out.
    """
    queue = _queue(fact)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.sum("synthetic_fraud_target_flag").alias("targets")]
    for c in capacities:
        selected = F.col("queue_position") <= _selected_count(c)
        aggs.append(F.count_if(selected).alias(f"sel_{c}"))
        aggs.append(F.coalesce(F.sum(F.when(selected, F.col("synthetic_fraud_target_flag"))),
                               F.lit(0)).alias(f"cap_{c}"))
    totals = queue.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(int(c)).alias("capacity_pct"),
                              F.col(f"sel_{c}").cast("bigint").alias("claims_selected"),
                              F.col(f"cap_{c}").cast("bigint").alias("targets_captured"))
                     for c in capacities])
    per = totals.select("n", "targets", F.inline(rows))
    precision = ratio("targets_captured", "claims_selected")
    return per.select(
        F.col("capacity_pct").cast("int"), "claims_selected", "targets_captured",
        precision.alias("review_precision"),
        ratio("targets_captured", "targets").alias("target_recall"),
        (F.lit(1.0) - precision).alias("non_target_review_rate"),
        F.try_divide(precision, ratio("targets", "n")).alias("lift_vs_random"))


def review_capacity_measures(fact: DataFrame, capacities=CAPACITIES) -> DataFrame:
    """The percentile queue: claims whose stored percentile, as a six-place decimal,
    is strictly above (100 - c) / 100."""
    claims = distinct_claims(fact).select(
        F.col("risk_rank_percentile").cast("decimal(12,6)").alias("_pct"),
        "synthetic_fraud_target_flag")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("synthetic_fraud_target_flag").alias("target_events")]
    for c in capacities:
        threshold = F.lit(Decimal(100 - int(c)) / Decimal(100)).cast("decimal(12,6)")
        selected = F.col("_pct") > threshold
        aggs.append(F.count_if(F.coalesce(selected, F.lit(False))).alias(f"sel_{c}"))
        aggs.append(F.sum(F.when(selected, F.col("synthetic_fraud_target_flag"))).alias(f"cap_{c}"))
    totals = claims.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(int(c)).alias("capacity"),
                              F.col(f"sel_{c}").cast("bigint").alias("claims_selected"),
                              F.col(f"cap_{c}").cast("bigint").alias("targets_captured"))
                     for c in capacities])
    per = totals.select("n", "target_events", F.inline(rows))
    precision = ratio("targets_captured", "claims_selected")
    base = ratio("target_events", "n")
    return per.select(
        F.col("capacity").cast("int"), (F.col("capacity") / 100.0).alias("capacity_pct"),
        "claims_selected", "targets_captured", F.col("target_events").cast("bigint"),
        precision.alias("review_precision"),
        ratio("targets_captured", "target_events").alias("target_recall"),
        (F.lit(1.0) - precision).alias("non_target_review_rate"),
        base.alias("base_target_rate"),
        F.try_divide(precision, base).alias("lift_vs_random"))


# Weights of the balanced effectiveness score and the cap applied to each index.
EFFECTIVENESS_WEIGHTS = {"throughput_index": 0.25, "service_index": 0.35, "quality_index": 0.25,
                         "complexity_index": 0.15}
INDEX_CAP = 1.5


def _effectiveness_parts(claims: DataFrame, by: list[str]) -> DataFrame:
    return claims.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sla_met_flag").alias("_sla"),
        F.sum("reopened_flag").alias("_reopen"), F.sum("complaint_flag").alias("_complaint"),
        F.sum("claim_amount").alias("_amount"), F.count("claim_amount").alias("_amount_n"))


def _measures(prefix: str, handlers: F.Column) -> dict:
    n = F.col(f"{prefix}_n")
    return {
        "load": ratio(n, handlers),
        "sla": ratio(F.col(f"{prefix}_sla"), n),
        "quality": F.lit(1.0) - ratio(F.col(f"{prefix}_reopen"), n) - ratio(F.col(f"{prefix}_complaint"), n),
        "severity": ratio(F.col(f"{prefix}_amount"), F.col(f"{prefix}_amount_n")),
    }


def handler_effectiveness(fact: DataFrame) -> DataFrame:
    """Throughput, service, quality and complexity indices per handler against the
    all-handler baseline, and the balanced score.

    Per-handler additive parts are aggregated once; the baseline is pooled from
    those parts, so the fact is scanned once and never averaged over ratios.
    """
    parts = _effectiveness_parts(distinct_claims(fact), ["handler_key"])
    base = parts.agg(
        F.sum("_n").alias("b_n"), F.sum("_sla").alias("b_sla"), F.sum("_reopen").alias("b_reopen"),
        F.sum("_complaint").alias("b_complaint"), F.sum("_amount").alias("b_amount"),
        F.sum("_amount_n").alias("b_amount_n"), F.count("handler_key").alias("b_handlers"))
    joined = parts.crossJoin(F.broadcast(base))
    mine = _measures("", F.when(F.col("handler_key").isNotNull(), F.lit(1)))
    theirs = _measures("b", F.col("b_handlers"))
    indices = {
        "throughput_index": F.try_divide(mine["load"], theirs["load"]),
        "service_index": F.try_divide(mine["sla"], theirs["sla"]),
        "quality_index": F.try_divide(mine["quality"], theirs["quality"]),
        "complexity_index": F.try_divide(mine["severity"], theirs["severity"]),
    }
    scored = joined.select("handler_key", *[v.alias(k) for k, v in indices.items()])
    return scored.select("handler_key", *indices.keys(), balanced_score(*[F.col(k) for k in indices]).alias(
        "balanced_score"))


def balanced_score(throughput, service, quality, complexity) -> F.Column:
    """0.25 T + 0.35 S + 0.25 Q + 0.15 C, each index capped at 1.5 and a null index counting 0."""
    parts = dict(zip(EFFECTIVENESS_WEIGHTS, (throughput, service, quality, complexity)))
    return sum(F.lit(EFFECTIVENESS_WEIGHTS[k]) * F.least(F.coalesce(v, F.lit(0.0)), F.lit(INDEX_CAP))
               for k, v in parts.items())


def _smallest(capacities, selected) -> F.Column:
    """The smallest capacity for which ``selected`` holds, else null."""
    return F.coalesce(*[F.when(selected(int(c)), F.lit(int(c))) for c in sorted(capacities)])


def review_queue_by_slice(fact: DataFrame, dim_product: DataFrame, dim_region: DataFrame,
                          capacities=CAPACITIES) -> DataFrame:
    """The ranked queue inside every product, region and loss month, beside the stored-percentile queue.

    All slices are ranked by one distributed sort: a slice may hold most claims, so
    its positions are global ones counted from the slice's first.
    """
    claims = distinct_claims(fact).select("claim_id", "fraud_risk_score", "claim_amount", "risk_rank_percentile",
                                          "loss_date", "product_key", "region_key")
    labelled = attach(attach(claims, dim_product, "product_key", ["product"]), dim_region, "region_key", ["region"])
    members = {"product": F.col("product"), "region": F.col("region"), "month": F.date_format("loss_date", "yyyy-MM")}
    sliced = labelled.select("claim_id", "fraud_risk_score", "claim_amount", "risk_rank_percentile", F.inline(F.array(*[
        F.struct(F.lit(slicer).alias("slicer"), member.alias("member")) for slicer, member in members.items()])))
    ranked = global_position(sliced, [F.col("slicer"), F.col("member").asc_nulls_first(), *queue_order()], "_at")
    slices = ranked.groupBy(F.col("slicer").alias("_slicer"), F.col("member").alias("_member")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    placed = ranked.join(slices, (F.col("slicer") == F.col("_slicer")) & F.col("member").eqNullSafe(F.col("_member")))
    position = F.col("_at") - F.col("_first") + 1
    stored = F.col("risk_rank_percentile").cast("decimal(12,6)")
    return placed.select(
        "slicer", "member", "claim_id", F.col("_n").alias("slice_claims"), position.alias("queue_position"),
        _smallest(capacities, lambda c: position <= _selected_count(c)).alias("ranked_capacity"),
        _smallest(capacities, lambda c: stored > F.lit(Decimal(100 - c) / 100)).alias("stored_capacity"))


def review_fairness(fact: DataFrame, dims: dict[str, DataFrame], capacities=CAPACITIES) -> DataFrame:
    """How often the queue selects claims of each product, region, claim type and channel, and how well.

    The claims are ranked and added up once per combination of the four labels;
    members are then summed from that small table.
    """
    attributes = ("product", "region", "claim_type", "channel")
    queue = _queue(fact, *[f"{a}_key" for a in attributes])
    for a in attributes:
        queue = attach(queue, dims[f"dim_{a}"], f"{a}_key", [a])
    target = F.col("synthetic_fraud_target_flag")
    sums = [F.count(F.lit(1)).alias("claims"), F.sum(target).alias("targets")]
    for c in capacities:
        chosen = F.col("queue_position") <= _selected_count(c)
        sums += [F.count_if(chosen).alias(f"sel_{c}"), F.sum(F.when(chosen, target).otherwise(0)).alias(f"cap_{c}")]
    cells = queue.groupBy("_n", *attributes).agg(*sums)
    per_member = cells.select("*", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("member")) for a in attributes])))
    rows = per_member.select("_n", "attribute", "member", "claims", "targets", F.inline(F.array(*[
        F.struct(F.lit(int(c)).alias("capacity_pct"), _selected_count(c).alias("_all"),
                 F.col(f"sel_{c}").alias("sel"), F.col(f"cap_{c}").alias("cap")) for c in capacities])))
    totals = rows.groupBy("capacity_pct", "attribute", "member", "_n", "_all").agg(
        F.sum("claims").alias("claims"), F.sum("sel").alias("claims_selected"),
        F.sum("targets").alias("targets"), F.sum("cap").alias("targets_captured"))
    rate = ratio("claims_selected", "claims")
    return totals.select(
        "capacity_pct", "attribute", "member", "claims", "claims_selected", rate.alias("selection_rate"),
        F.try_divide(rate, ratio("_all", "_n")).alias("selection_ratio"), ratio("targets", "claims").alias("target_rate"),
        "targets_captured", ratio("targets_captured", "claims_selected").alias("review_precision"),
        ratio("targets_captured", "targets").alias("target_recall"))
