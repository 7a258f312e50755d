"""Hand-computed cases for the business rules, boundaries included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimscope.functions import rules as R
from claimscope.functions.text import normalize_text
from claimscope.operators import enrich, periods, portfolio, review
from claimscope.operators.measures import exact_quantiles
from claimscope.sources.tables import read_dimensions
from tests.builders import fact
from tests.oracle import data_root


@pytest.fixture(scope="module")
def dims(spark):
    return read_dimensions(spark, data_root("sf0.001"))


def test_severity_bands_are_closed_on_the_right(spark):
    amounts = ["25000", "25000.01", "100000", "250000", "250000.01", None]
    df = spark.createDataFrame([(a,) for a in amounts], "a string").select(F.col("a").cast("decimal(18,2)").alias("a"))
    got = [tuple(r) for r in df.select(R.severity_band("a"), R.severity_key("a"), R.is_large_loss("a")).collect()]
    assert got == [("Low", 1, False), ("Moderate", 2, False), ("Moderate", 2, False), ("High", 3, True),
                   ("Large Loss", 4, True), (None, None, False)]


def test_risk_bands_and_review_priority(spark):
    scores = ["30", "55", "70", "75", "85", "85.1"]
    df = spark.createDataFrame([(s,) for s in scores], "s string").select(F.col("s").cast("decimal(5,2)").alias("s"))
    got = df.select(R.risk_band("s"), R.review_priority("s")).collect()
    assert [r[0] for r in got] == ["Low", "Moderate", "High", "High", "Critical", "Critical"]
    assert [r[1] for r in got] == ["Routine", "Routine", "Monitor", "Priority", "Priority", "Immediate"]


def test_referral_flag(spark):
    rows = [("70", "1"), ("58", "250000"), ("57.9", "250000"), (None, "300000"), ("60", None)]
    df = spark.createDataFrame(rows, "s string, a string").select(
        F.col("s").cast("decimal(5,2)").alias("s"), F.col("a").cast("decimal(18,2)").alias("a"))
    assert [r[0] for r in df.select(R.referral_flag("s", "a")).collect()] == [1, 1, 0, 0, 0]


def test_reserve_rule_example(spark, dims):
    claims = fact(spark, [{"claim_id": "C1", "status_key": 6, "claim_amount": Decimal("1000.00"),
                           "approved_amount": Decimal("900.00"), "paid_amount": Decimal("100.00"),
                           "claim_type_key": 1, "product_key": 1}])
    row = enrich.claim_financials(claims, dims["dim_claim_type"], dims["dim_product"]).first()
    assert row.reserve_amount == Decimal("818.00") and row.total_incurred == Decimal("918.00")


def test_reserve_rounds_half_to_even(spark, dims):
    # 0.75 x 1.02 = 0.7650: half-even gives 0.76 where half-up would give 0.77.
    claims = fact(spark, [{"claim_id": "C1", "status_key": 1, "claim_amount": Decimal("1.00"),
                           "approved_amount": Decimal("0.75"), "paid_amount": Decimal("0.00")},
                          {"claim_id": "C2", "status_key": 1, "claim_amount": None,
                           "approved_amount": Decimal("0.75"), "paid_amount": Decimal("0.00")},
                          {"claim_id": "C3", "status_key": 7, "claim_amount": Decimal("1.00"),
                           "approved_amount": Decimal("0.75"), "paid_amount": Decimal("0.75")}])
    got = {r.claim_id: r for r in enrich.claim_financials(claims, dims["dim_claim_type"], dims["dim_product"]).collect()}
    assert got["C1"].reserve_amount == Decimal("0.76")
    assert got["C2"].reserve_amount is None
    assert got["C3"].reserve_amount == Decimal("0.00") and got["C3"].total_incurred == Decimal("0.75")


def test_sla_met_settled_open_and_rejected(spark, dims):
    rows = [
        {"claim_id": "SETTLED", "status_key": 7, "report_date": dt.date(2026, 1, 1),
         "settlement_date": dt.date(2026, 2, 5), "claim_amount": Decimal("1000.00")},
        {"claim_id": "OPEN", "status_key": 1, "report_date": dt.date(2026, 7, 26), "claim_amount": Decimal("1000.00")},
        {"claim_id": "REJECTED", "status_key": 8, "report_date": dt.date(2025, 8, 1), "claim_amount": Decimal("1000.00")},
    ]
    got = {r.claim_id: r for r in enrich.sla_compliance_flag(
        fact(spark, rows), dims["dim_claim_type"], dims["dim_product"], dims["dim_status"]).collect()}
    assert got["SETTLED"].sla_target_days == 35 and got["SETTLED"].sla_met_flag == 1
    assert got["OPEN"].sla_met_flag == 0
    assert got["REJECTED"].sla_met_flag == 1


def test_exact_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v int")
    row = exact_quantiles(df, "v", [0.5, 0.9], [], ["median", "p90"]).first()
    assert row.median == pytest.approx(2.5) and row.p90 == pytest.approx(7.9)


def test_exact_quantiles_per_group_match_spark_percentile(spark):
    rows = [(g, v) for g in ("a", "b", None) for v in range(0, 97, 3 if g == "a" else 7)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    ours = {r.g: (r.q1, r.q2) for r in exact_quantiles(df, "v", [0.25, 0.9], ["g"], ["q1", "q2"]).collect()}
    spark_exact = {r.g: (r.q1, r.q2) for r in df.groupBy("g").agg(
        F.percentile("v", 0.25).alias("q1"), F.percentile("v", 0.9).alias("q2")).collect() if r.q1 is not None}
    assert ours.keys() == spark_exact.keys()
    for g in ours:
        assert ours[g] == pytest.approx(spark_exact[g])


def test_queue_ties_by_claim_id_and_stored_percentile(spark):
    rows = [{"claim_id": f"C{i:02d}", "fraud_risk_score": Decimal("50.00"), "claim_amount": Decimal("100.00"),
             "risk_rank_percentile": i / 10} for i in range(1, 11)]
    claims = fact(spark, rows)
    queue = review.review_queue(claims).where("capacity_pct = 15 AND selected_for_review = 1")
    assert sorted(r.claim_id for r in queue.collect()) == ["C01", "C02"]
    measures = {r.capacity: r for r in review.review_capacity_measures(claims).collect()}
    assert measures[15].claims_selected == 2  # percentiles 0.9 and 1.0 lie above 0.85
    assert measures[10].claims_selected == 1  # 0.9 is not above 0.90


def test_empty_slice_gives_zero_counts_and_null_ratios(spark, dims):
    claims = fact(spark, [{"claim_id": "C1", "status_key": 7}])
    row = portfolio.aged_concentration(claims, dims["dim_status"]).first()
    assert row.open_claims == 0 and row.aged_claims == 0
    assert row.aged_claim_share is None and row.aged_reserve_share is None
    backlog = portfolio.open_backlog(claims, dims["dim_status"]).first()
    assert backlog.backlog_pct is None and backlog.reserve_per_open_claim is None


def test_balanced_score_caps_and_weights(spark):
    df = spark.createDataFrame([(2.0, 1.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0)], "t double, s double, q double, c double")
    got = [r[0] for r in df.select(review.balanced_score(F.col("t"), F.col("s"), F.col("q"), F.col("c"))).collect()]
    assert got == pytest.approx([1.125, 0.75])


def test_month_gap_shifts_row_lag_but_not_calendar_lag(spark):
    months = [dt.date(2024, m, 15) for m in range(1, 13) if m != 6] + [dt.date(2025, 1, 15), dt.date(2025, 2, 15)]
    claims = fact(spark, [{"claim_id": f"C{i:02d}", "loss_date": d} for i, d in enumerate(months)])
    perf = {(r.loss_year, r.loss_month): r for r in portfolio.monthly_performance(claims).collect()}
    assert perf[(2025, 2)].claims_prior_year == 1  # twelve rows back is 2024-01
    rows = portfolio.monthly_performance(claims).orderBy("loss_year", "loss_month").collect()
    assert (rows[0].loss_year, rows[0].loss_month) == (2024, 1) and rows[12].claims_prior_year == rows[0].claims
    yoy = {r.year_month: r for r in periods.prior_year_comparison(claims, spark).collect()}
    assert yoy["2025-02"].claims_py == 1 and yoy["2025-06"].claims_py == 0
    assert yoy["2024-06"].claims == 0 and yoy["2025-06"].claims_yoy is None


def test_leap_day_belongs_to_the_prior_year_of_february(spark):
    claims = fact(spark, [{"claim_id": "LEAP", "loss_date": dt.date(2024, 2, 29)}])
    yoy = {r.year_month: r for r in periods.prior_year_comparison(claims, spark).collect()}
    assert yoy["2025-02"].claims_py == 1 and yoy["2024-02"].claims_py is None


def test_normalize_text(spark):
    rows = [("  a ",), ("  ",), (None,), ("\u0001",), (" Gauteng\t",), ("Free\u0007 State",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(normalize_text("v")).collect()]
    assert got == ["a", None, None, "", "Gauteng", "Free State"]


def test_prior_claims_count_caps_and_orders_by_claim_id(spark):
    rows = [{"claim_id": f"C{i:03d}", "policy_id": "FLEET"} for i in range(20)]
    rows += [{"claim_id": "D2", "policy_id": "P2"}, {"claim_id": "D1", "policy_id": "P2"}]
    got = {r.claim_id: r.prior_claims_count for r in enrich.prior_claims_count(fact(spark, rows)).collect()}
    assert [got[f"C{i:03d}"] for i in range(8)] == [0, 1, 2, 3, 4, 5, 6, 6]
    assert got["C019"] == 6 and got["D1"] == 0 and got["D2"] == 1


def test_repeated_fact_rows_count_once(spark, dims):
    rows = [{"claim_id": "C1", "total_incurred": Decimal("10.00")}] * 3 + [{"claim_id": "C2", "total_incurred": Decimal("5.00")}]
    row = portfolio.portfolio_kpis(fact(spark, rows), dims["dim_status"]).first()
    assert row.total_claims == 2 and row.total_incurred == Decimal("15.00")
