-- Risk band and key from the stored score, closed on the right.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score AS s FROM fact_claims)
SELECT claim_id,
       CASE WHEN s IS NULL THEN NULL WHEN s <= 30 THEN 'Low' WHEN s <= 55 THEN 'Moderate' WHEN s <= 75 THEN 'High' ELSE 'Critical' END AS risk_band,
       CAST(CASE WHEN s IS NULL THEN NULL WHEN s <= 30 THEN 1 WHEN s <= 55 THEN 2 WHEN s <= 75 THEN 3 ELSE 4 END AS INTEGER) AS risk_key
FROM f
