-- Severity band and key of each claim by its claimed amount, closed on the right.
WITH f AS (SELECT DISTINCT claim_id, claim_amount FROM fact_claims)
SELECT claim_id,
       CASE WHEN claim_amount IS NULL THEN NULL WHEN claim_amount <= 25000 THEN 'Low'
            WHEN claim_amount <= 100000 THEN 'Moderate' WHEN claim_amount <= 250000 THEN 'High'
            ELSE 'Large Loss' END AS severity_band,
       CAST(CASE WHEN claim_amount IS NULL THEN NULL WHEN claim_amount <= 25000 THEN 1
            WHEN claim_amount <= 100000 THEN 2 WHEN claim_amount <= 250000 THEN 3 ELSE 4 END AS INTEGER) AS severity_key
FROM f
