-- Exact queue position and percent rank over the whole portfolio.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score, claim_amount FROM fact_claims)
SELECT claim_id,
       ROW_NUMBER() OVER (ORDER BY fraud_risk_score DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_id ASC) AS queue_position,
       CASE WHEN COUNT(*) OVER () = 1 THEN 0.0
            ELSE CAST(ROW_NUMBER() OVER (ORDER BY fraud_risk_score DESC NULLS LAST, claim_id ASC) - 1 AS DOUBLE) / (COUNT(*) OVER () - 1) END AS risk_rank
FROM f
