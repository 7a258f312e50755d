-- Per capacity: selected, captured, precision, recall, non-target rate and lift.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score, claim_amount, synthetic_fraud_target_flag FROM fact_claims),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY fraud_risk_score DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_id ASC) AS pos,
             COUNT(*) OVER () AS n, SUM(synthetic_fraud_target_flag) OVER () AS targets FROM f),
c AS (SELECT * FROM (VALUES (5), (10), (15), (20)) v(capacity_pct)),
s AS (
  SELECT c.capacity_pct, COUNT(*) FILTER (WHERE r.pos <= (r.n * c.capacity_pct + 99) // 100) AS claims_selected,
         COALESCE(SUM(r.synthetic_fraud_target_flag) FILTER (WHERE r.pos <= (r.n * c.capacity_pct + 99) // 100), 0) AS captured,
         MAX(r.targets) AS targets, MAX(r.n) AS n
  FROM c CROSS JOIN r GROUP BY c.capacity_pct)
SELECT CAST(capacity_pct AS INTEGER) AS capacity_pct, CAST(claims_selected AS BIGINT) AS claims_selected,
       CAST(captured AS BIGINT) AS targets_captured,
       CAST(captured AS DOUBLE) / NULLIF(claims_selected, 0) AS review_precision,
       CAST(captured AS DOUBLE) / NULLIF(targets, 0) AS target_recall,
       1.0 - CAST(captured AS DOUBLE) / NULLIF(claims_selected, 0) AS non_target_review_rate,
       (CAST(captured AS DOUBLE) / NULLIF(claims_selected, 0)) / NULLIF(CAST(targets AS DOUBLE) / NULLIF(n, 0), 0) AS lift_vs_random
FROM s
