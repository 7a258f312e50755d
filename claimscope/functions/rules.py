"""Business rules of the claims model as row-local Column expressions.

Every rule is a pure function of columns, so the same code serves batch jobs,
streams and the enrichment operators. Bands are closed on the right: an amount
of exactly 250,000 is band High, and a score of exactly 75 is band High.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.schemas import (AS_OF, COMPLEX_CLAIM_TYPES, COMPLEX_PRODUCT, LARGE_LOSS_AMOUNT,
                                MONEY_TYPE, STATUS_CLOSED, STATUS_REJECTED, STATUS_SETTLED)

# Severity bands by claimed amount: upper bound (inclusive), label, key.
SEVERITY_BANDS = ((25000, "Low", 1), (100000, "Moderate", 2), (250000, "High", 3))
SEVERITY_TOP = ("Large Loss", 4)

# Risk bands by score: upper bound (inclusive), label, key.
RISK_BANDS = ((30, "Low", 1), (55, "Moderate", 2), (75, "High", 3))
RISK_TOP = ("Critical", 4)

# Review priority by score: upper bound (inclusive), label.
PRIORITY_BANDS = ((55, "Routine"), (70, "Monitor"), (85, "Priority"))
PRIORITY_TOP = "Immediate"

# Complexity label by points (0 and 1 are both Standard) and its SLA target in days.
COMPLEXITY_LABELS = ((1, "Standard"), (2, "Moderate"), (3, "Complex"))
COMPLEXITY_TOP = "Specialist"
SLA_TARGET_DAYS = {"Standard": 35, "Moderate": 55, "Complex": 80, "Specialist": 110}

# Logistic risk score: intercept, coefficients and offset.
RISK_INTERCEPT = -3.35
RISK_DELAY = 0.115
RISK_PRIOR = 0.31
RISK_PRIOR_CAP = 4
RISK_THEFT = 0.72
RISK_FIRE = 0.35
RISK_LARGE_LOSS = 0.43
RISK_REMOTE_CHANNEL = 0.28
RISK_REMOTE_CHANNELS = ("Digital", "Direct")
RISK_SHORT_TENURE = 0.37
RISK_SHORT_TENURE_MONTHS = 9
RISK_HOT_REGION = 0.22
RISK_HOT_REGIONS = ("Gauteng", "KwaZulu-Natal")
RISK_OFFSET = 1.6
RISK_MIN, RISK_MAX = 1.0, 99.8

# Fraud referral: a score at or above 70, or at or above 58 on a large loss.
REFERRAL_SCORE = 70
REFERRAL_LARGE_LOSS_SCORE = 58

# Reserve rule: uplift on the approved amount by complexity, and a floor share of the claim.
RESERVE_UPLIFT_COMPLEX = "1.08"
RESERVE_UPLIFT_STANDARD = "1.02"
RESERVE_UPLIFT_MIN_POINTS = 3
RESERVE_FLOOR_SHARE = "0.12"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _band(value: Column, bands, top_label, top_key=None, with_key=False) -> Column:
    expr = None
    for band in bands:
        out = F.lit(band[2] if with_key else band[1])
        expr = F.when(value <= band[0], out) if expr is None else expr.when(value <= band[0], out)
    top = top_key if with_key else top_label
    return F.when(value.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(top)))


def severity_band(amount) -> Column:
    a = _col(amount)
    return _band(a, SEVERITY_BANDS, SEVERITY_TOP[0]).cast("string")


def severity_key(amount) -> Column:
    a = _col(amount)
    return _band(a, SEVERITY_BANDS, None, SEVERITY_TOP[1], with_key=True).cast("int")


def risk_band(score) -> Column:
    return _band(_col(score), RISK_BANDS, RISK_TOP[0]).cast("string")


def risk_key(score) -> Column:
    return _band(_col(score), RISK_BANDS, None, RISK_TOP[1], with_key=True).cast("int")


def review_priority(score) -> Column:
    s = _col(score)
    expr = None
    for bound, label in PRIORITY_BANDS:
        expr = F.when(s <= bound, label) if expr is None else expr.when(s <= bound, label)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(PRIORITY_TOP))


def is_large_loss(amount) -> Column:
    """Claimed amount at or above the large-loss threshold; null amounts never are."""
    return F.coalesce(_col(amount) >= LARGE_LOSS_AMOUNT, F.lit(False))


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def complexity_points(amount, claim_type_label, product_label) -> Column:
    a = _col(amount)
    return (_flag(a >= 100000) + _flag(a >= 250000)
            + _flag(_col(claim_type_label).isin(*COMPLEX_CLAIM_TYPES))
            + _flag(_col(product_label) == COMPLEX_PRODUCT)).cast("int")


def complexity_label(points) -> Column:
    p = _col(points)
    expr = None
    for bound, label in COMPLEXITY_LABELS:
        expr = F.when(p <= bound, label) if expr is None else expr.when(p <= bound, label)
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(COMPLEXITY_TOP))


def sla_target_days(complexity) -> Column:
    mapping = F.create_map(*[x for k, v in SLA_TARGET_DAYS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _col(complexity)).cast("int")


def approved_after_decision(status_key, approved) -> Column:
    """Rejected claims carry no approved amount."""
    return F.when(_col(status_key) == STATUS_REJECTED, F.lit(0).cast(MONEY_TYPE)).otherwise(
        _col(approved)).cast(MONEY_TYPE)


def case_reserve(status_key, points, claim_amount, approved, paid) -> Column:
    """Reserve: 0 when settled, rejected or closed; otherwise the larger of the uplifted
    approved amount less payments and a floor share of the claim, half-even to cents."""
    uplift = F.when(_col(points) >= RESERVE_UPLIFT_MIN_POINTS,
                    F.lit(RESERVE_UPLIFT_COMPLEX).cast("decimal(3,2)")).otherwise(
        F.lit(RESERVE_UPLIFT_STANDARD).cast("decimal(3,2)"))
    open_reserve = F.greatest(_col(approved) * uplift - _col(paid),
                              F.lit(RESERVE_FLOOR_SHARE).cast("decimal(3,2)") * _col(claim_amount))
    terminal = _col(status_key).isin(STATUS_SETTLED, STATUS_REJECTED, STATUS_CLOSED)
    return (F.when(terminal, F.lit(0).cast(MONEY_TYPE))
            .when(_col(claim_amount).isNull(), F.lit(None).cast(MONEY_TYPE))
            .otherwise(F.bround(open_reserve, 2).cast(MONEY_TYPE)))


def incurred(paid, reserve) -> Column:
    return (_col(paid) + _col(reserve)).cast(MONEY_TYPE)


def settlement_days(status_key, report_date, settlement_date) -> Column:
    paid_status = _col(status_key).isin(STATUS_SETTLED, STATUS_CLOSED)
    return F.when(paid_status & _col(settlement_date).isNotNull(),
                  F.datediff(_col(settlement_date), _col(report_date))).cast("int")


def open_age_days(open_status_flag, report_date, as_of: _dt.date = AS_OF) -> Column:
    """0 for a closed status, else days since report (never negative); null for an
    unknown status."""
    age = F.datediff(F.lit(as_of), _col(report_date))
    flag = _col(open_status_flag)
    return (F.when(flag == 0, F.lit(0))
            .when((flag == 1) & age.isNotNull(), F.when(age < 0, F.lit(0)).otherwise(age))
            ).cast("int")


def sla_met(settle_days, open_age, target) -> Column:
    s, a, t = _col(settle_days), _col(open_age), _col(target)
    return (F.when(s.isNotNull(), (s <= t).cast("int"))
            .when(a.isNotNull(), (a <= t).cast("int"))).cast("int")


def risk_score(delay, prior, claim_type_label, amount, channel_label, tenure,
               region_label) -> Column:
    """Logistic review-priority score in [1, 99.8], one decimal, half-even."""
    d, p, ten = _col(delay), _col(prior), _col(tenure)
    z = (F.lit(RISK_INTERCEPT) + F.lit(RISK_DELAY) * d
         + F.lit(RISK_PRIOR) * F.least(p, F.lit(RISK_PRIOR_CAP))
         + F.lit(RISK_THEFT) * _flag(_col(claim_type_label) == "Theft")
         + F.lit(RISK_FIRE) * _flag(_col(claim_type_label) == "Fire")
         + F.lit(RISK_LARGE_LOSS) * _flag(_col(amount) >= LARGE_LOSS_AMOUNT)
         + F.lit(RISK_REMOTE_CHANNEL) * _flag(_col(channel_label).isin(*RISK_REMOTE_CHANNELS))
         + F.lit(RISK_SHORT_TENURE) * _flag(ten < RISK_SHORT_TENURE_MONTHS)
         + F.lit(RISK_HOT_REGION) * _flag(_col(region_label).isin(*RISK_HOT_REGIONS)))
    raw = F.lit(100.0) / (F.lit(1.0) + F.exp(-(z + F.lit(RISK_OFFSET))))
    clipped = F.when(raw < RISK_MIN, F.lit(RISK_MIN)).when(raw > RISK_MAX, F.lit(RISK_MAX)).otherwise(raw)
    score = F.bround(clipped, 1)
    return F.when(d.isNull() | p.isNull() | ten.isNull(), F.lit(None).cast("double")).otherwise(
        score).cast(T.DoubleType())


def referral_flag(score, amount) -> Column:
    s = _col(score)
    high = F.coalesce(s >= REFERRAL_SCORE, F.lit(False))
    large = F.coalesce((s >= REFERRAL_LARGE_LOSS_SCORE) & (_col(amount) >= LARGE_LOSS_AMOUNT),
                       F.lit(False))
    return (high | large).cast("int")


def date_key(date_col) -> Column:
    return F.date_format(_col(date_col), "yyyyMMdd").cast("int")


def report_month(report_date) -> Column:
    return F.date_format(_col(report_date), "yyyy-MM")
