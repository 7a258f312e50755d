-- Review priority from the stored score.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score AS s FROM fact_claims)
SELECT claim_id,
       CASE WHEN s IS NULL THEN NULL WHEN s <= 55 THEN 'Routine' WHEN s <= 70 THEN 'Monitor' WHEN s <= 85 THEN 'Priority' ELSE 'Immediate' END AS review_priority
FROM f
