-- SLA target from recomputed complexity, and whether settlement time or open age meets it.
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
