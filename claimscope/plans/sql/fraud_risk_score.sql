-- Logistic review-priority score, clipped to [1, 99.8], one decimal half-even.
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
