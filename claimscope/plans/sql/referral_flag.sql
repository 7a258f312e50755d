-- Fraud referral from the stored score and the claimed amount.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score, claim_amount FROM fact_claims)
SELECT claim_id,
       CAST(COALESCE(fraud_risk_score >= 70, FALSE) OR COALESCE(fraud_risk_score >= 58 AND claim_amount >= 250000, FALSE) AS INTEGER) AS fraud_referral_flag
FROM f
