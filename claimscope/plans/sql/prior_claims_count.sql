-- Earlier claims (smaller claim id) on the same policy, capped at six.
WITH f AS (SELECT DISTINCT claim_id, policy_id FROM fact_claims)
SELECT claim_id, policy_id,
       CAST(LEAST(ROW_NUMBER() OVER (PARTITION BY policy_id ORDER BY claim_id) - 1, 6) AS INTEGER) AS prior_claims_count
FROM f
