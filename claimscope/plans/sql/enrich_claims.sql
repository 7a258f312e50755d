-- Every per-claim rule in one row per claim: each column equals the same-named column of its rule.
SELECT s.claim_id, s.severity_band, c.claim_complexity, f.approved_amount, f.reserve_amount, f.total_incurred,
       t.settlement_days, t.open_claim_age_days, l.sla_target_days, l.sla_met_flag,
       r.fraud_risk_score AS rescored_risk_score, x.fraud_referral_flag, b.risk_band, p.review_priority,
       q.risk_rank_percentile, q.ingestion_batch
FROM (-- Severity band and key of each claim by its claimed amount, closed on the right.
WITH f AS (SELECT DISTINCT claim_id, claim_amount FROM fact_claims)
SELECT claim_id,
       CASE WHEN claim_amount IS NULL THEN NULL WHEN claim_amount <= 25000 THEN 'Low'
            WHEN claim_amount <= 100000 THEN 'Moderate' WHEN claim_amount <= 250000 THEN 'High'
            ELSE 'Large Loss' END AS severity_band,
       CAST(CASE WHEN claim_amount IS NULL THEN NULL WHEN claim_amount <= 25000 THEN 1
            WHEN claim_amount <= 100000 THEN 2 WHEN claim_amount <= 250000 THEN 3 ELSE 4 END AS INTEGER) AS severity_key
FROM f
) s
JOIN (-- Complexity points and label from amount, claim type and product.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
p AS (
  SELECT f.claim_id,
         CAST(COALESCE(f.claim_amount >= 100000, FALSE) AS INTEGER)
         + CAST(COALESCE(f.claim_amount >= 250000, FALSE) AS INTEGER)
         + CAST(COALESCE(t.claim_type IN ('Fire', 'Liability', 'Flood', 'Weather'), FALSE) AS INTEGER)
         + CAST(COALESCE(d.product = 'Agricultural', FALSE) AS INTEGER) AS complexity_points
  FROM f LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         LEFT JOIN dim_product d ON f.product_key = d.product_key)
SELECT claim_id, CAST(complexity_points AS INTEGER) AS complexity_points,
       CASE WHEN complexity_points <= 1 THEN 'Standard' WHEN complexity_points = 2 THEN 'Moderate'
            WHEN complexity_points = 3 THEN 'Complex' ELSE 'Specialist' END AS claim_complexity
FROM p
) c USING (claim_id)
JOIN (-- Approved, reserve and incurred under the reserving rule, reserve rounded half-even to cents.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
p AS (
  SELECT f.*,
         CAST(COALESCE(f.claim_amount >= 100000, FALSE) AS INTEGER)
         + CAST(COALESCE(f.claim_amount >= 250000, FALSE) AS INTEGER)
         + CAST(COALESCE(t.claim_type IN ('Fire', 'Liability', 'Flood', 'Weather'), FALSE) AS INTEGER)
         + CAST(COALESCE(d.product = 'Agricultural', FALSE) AS INTEGER) AS points
  FROM f LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         LEFT JOIN dim_product d ON f.product_key = d.product_key),
r AS (
  SELECT *, CAST(GREATEST(approved_amount * (CASE WHEN points >= 3 THEN 1.08 ELSE 1.02 END) - paid_amount,
                          0.12 * claim_amount) * 10000 AS HUGEINT) AS v
  FROM p),
q AS (
  SELECT *, CASE WHEN v >= 0 THEN v // 100 + CASE WHEN v % 100 > 50 OR (v % 100 = 50 AND (v // 100) % 2 = 1) THEN 1 ELSE 0 END
                 ELSE -((-v) // 100 + CASE WHEN (-v) % 100 > 50 OR ((-v) % 100 = 50 AND ((-v) // 100) % 2 = 1) THEN 1 ELSE 0 END) END AS cents
  FROM r),
o AS (
  SELECT claim_id,
         CAST(CASE WHEN status_key = 8 THEN 0 ELSE approved_amount END AS DECIMAL(18,2)) AS approved_amount,
         CAST(CASE WHEN status_key IN (7, 8, 9) THEN 0 WHEN claim_amount IS NULL THEN NULL
                   ELSE CAST(cents AS DECIMAL(38,0)) / 100 END AS DECIMAL(18,2)) AS reserve_amount,
         paid_amount
  FROM q)
SELECT claim_id, approved_amount, reserve_amount, CAST(paid_amount + reserve_amount AS DECIMAL(18,2)) AS total_incurred FROM o
) f USING (claim_id)
JOIN (-- Settlement days for settled and closed claims; open age at 2026-08-31.
WITH f AS (SELECT DISTINCT * FROM fact_claims)
SELECT f.claim_id,
       CAST(CASE WHEN f.status_key IN (7, 9) AND f.settlement_date IS NOT NULL
                 THEN date_diff('day', f.report_date, f.settlement_date) END AS INTEGER) AS settlement_days,
       CAST(CASE WHEN s.open_status_flag = 0 THEN 0
                 WHEN s.open_status_flag = 1 THEN GREATEST(date_diff('day', f.report_date, DATE '2026-08-31'), 0) END AS INTEGER) AS open_claim_age_days
FROM f LEFT JOIN dim_status s ON f.status_key = s.status_key
) t USING (claim_id)
JOIN (-- SLA target from recomputed complexity, and whether settlement time or open age meets it.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
p AS (
  SELECT f.claim_id,
         CAST(COALESCE(f.claim_amount >= 100000, FALSE) AS INTEGER)
         + CAST(COALESCE(f.claim_amount >= 250000, FALSE) AS INTEGER)
         + CAST(COALESCE(t.claim_type IN ('Fire', 'Liability', 'Flood', 'Weather'), FALSE) AS INTEGER)
         + CAST(COALESCE(d.product = 'Agricultural', FALSE) AS INTEGER) AS points,
         CASE WHEN f.status_key IN (7, 9) AND f.settlement_date IS NOT NULL
              THEN date_diff('day', f.report_date, f.settlement_date) END AS sd,
         CASE WHEN s.open_status_flag = 0 THEN 0
              WHEN s.open_status_flag = 1 THEN GREATEST(date_diff('day', f.report_date, DATE '2026-08-31'), 0) END AS age
  FROM f LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         LEFT JOIN dim_product d ON f.product_key = d.product_key
         LEFT JOIN dim_status s ON f.status_key = s.status_key),
g AS (SELECT *, CASE WHEN points <= 1 THEN 35 WHEN points = 2 THEN 55 WHEN points = 3 THEN 80 ELSE 110 END AS target FROM p)
SELECT claim_id, CAST(target AS INTEGER) AS sla_target_days,
       CAST(CASE WHEN sd IS NOT NULL THEN sd <= target WHEN age IS NOT NULL THEN age <= target END AS INTEGER) AS sla_met_flag
FROM g
) l USING (claim_id)
JOIN (-- Logistic review-priority score, clipped to [1, 99.8], one decimal half-even.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
z AS (
  SELECT f.claim_id, f.reporting_delay_days AS d, f.prior_claims_count AS p, f.policy_tenure_months AS ten,
         -3.35 + 0.115 * f.reporting_delay_days + 0.31 * LEAST(f.prior_claims_count, 4)
         + 0.72 * CAST(COALESCE(t.claim_type = 'Theft', FALSE) AS INTEGER)
         + 0.35 * CAST(COALESCE(t.claim_type = 'Fire', FALSE) AS INTEGER)
         + 0.43 * CAST(COALESCE(f.claim_amount >= 250000, FALSE) AS INTEGER)
         + 0.28 * CAST(COALESCE(c.channel IN ('Digital', 'Direct'), FALSE) AS INTEGER)
         + 0.37 * CAST(COALESCE(f.policy_tenure_months < 9, FALSE) AS INTEGER)
         + 0.22 * CAST(COALESCE(r.region IN ('Gauteng', 'KwaZulu-Natal'), FALSE) AS INTEGER) AS z
  FROM f LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         LEFT JOIN dim_channel c ON f.channel_key = c.channel_key
         LEFT JOIN dim_region r ON f.region_key = r.region_key)
SELECT claim_id,
       CASE WHEN d IS NULL OR p IS NULL OR ten IS NULL THEN NULL
            ELSE round_even(LEAST(GREATEST(100.0 / (1.0 + exp(-(CAST(z AS DOUBLE) + 1.6))), 1.0), 99.8), 1) END AS fraud_risk_score
FROM z
) r USING (claim_id)
JOIN (-- Fraud referral from the stored score and the claimed amount.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score, claim_amount FROM fact_claims)
SELECT claim_id,
       CAST(COALESCE(fraud_risk_score >= 70, FALSE) OR COALESCE(fraud_risk_score >= 58 AND claim_amount >= 250000, FALSE) AS INTEGER) AS fraud_referral_flag
FROM f
) x USING (claim_id)
JOIN (-- Risk band and key from the stored score, closed on the right.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score AS s FROM fact_claims)
SELECT claim_id,
       CASE WHEN s IS NULL THEN NULL WHEN s <= 30 THEN 'Low' WHEN s <= 55 THEN 'Moderate' WHEN s <= 75 THEN 'High' ELSE 'Critical' END AS risk_band,
       CAST(CASE WHEN s IS NULL THEN NULL WHEN s <= 30 THEN 1 WHEN s <= 55 THEN 2 WHEN s <= 75 THEN 3 ELSE 4 END AS INTEGER) AS risk_key
FROM f
) b USING (claim_id)
JOIN (-- Review priority from the stored score.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score AS s FROM fact_claims)
SELECT claim_id,
       CASE WHEN s IS NULL THEN NULL WHEN s <= 55 THEN 'Routine' WHEN s <= 70 THEN 'Monitor' WHEN s <= 85 THEN 'Priority' ELSE 'Immediate' END AS review_priority
FROM f
) p USING (claim_id)
JOIN (-- Ordinal percentile of the stored score over all claims, and the report-month batch.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score, report_date FROM fact_claims),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY fraud_risk_score ASC NULLS FIRST, claim_id ASC) AS pos, COUNT(*) OVER () AS n FROM f)
SELECT claim_id, CAST(round_even(CAST(pos AS DECIMAL(38,0)) / CAST(n AS DECIMAL(38,0)), 6) AS DOUBLE) AS risk_rank_percentile,
       strftime(report_date, '%Y-%m') AS ingestion_batch
FROM r
) q USING (claim_id)
