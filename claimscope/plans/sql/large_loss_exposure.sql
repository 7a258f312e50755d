-- Large-loss count and incurred cost per claim type key.
WITH f AS (SELECT DISTINCT * FROM fact_claims)
SELECT f.claim_type_key, d.claim_type, COUNT(*) AS claims,
       COUNT(*) FILTER (WHERE f.claim_amount >= 250000) AS large_loss_count,
       CAST(COALESCE(SUM(f.total_incurred) FILTER (WHERE f.claim_amount >= 250000), 0) AS DECIMAL(28,2)) AS large_loss_exposure
FROM f LEFT JOIN dim_claim_type d ON f.claim_type_key = d.claim_type_key
GROUP BY f.claim_type_key, d.claim_type
