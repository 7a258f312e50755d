-- Every claim at every investigation capacity with its selection flag.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score, claim_amount, synthetic_fraud_target_flag FROM fact_claims),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY fraud_risk_score DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_id ASC) AS queue_position,
             COUNT(*) OVER () AS n FROM f),
c AS (SELECT * FROM (VALUES (5), (10), (15), (20)) v(capacity_pct))
SELECT CAST(c.capacity_pct AS INTEGER) AS capacity_pct, r.claim_id, r.fraud_risk_score, r.queue_position,
       r.synthetic_fraud_target_flag,
       CAST(r.queue_position <= (r.n * c.capacity_pct + 99) // 100 AS INTEGER) AS selected_for_review
FROM r CROSS JOIN c
