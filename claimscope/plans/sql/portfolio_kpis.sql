-- Core portfolio measures in one row.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
o AS (SELECT f.*, COALESCE(s.open_status_flag = 1, FALSE) AS is_open FROM f LEFT JOIN dim_status s ON f.status_key = s.status_key),
a AS (
  SELECT COUNT(*) AS total_claims,
         COUNT(*) FILTER (WHERE is_open) AS open_claims,
         COUNT(*) FILTER (WHERE status_key = 7) AS settled_claims,
         COUNT(*) FILTER (WHERE status_key = 8) AS rejected_claims,
         COUNT(DISTINCT policy_id) AS policies,
         CAST(SUM(claim_amount) AS DECIMAL(28,2)) AS total_claim_amount,
         CAST(SUM(approved_amount) AS DECIMAL(28,2)) AS total_approved,
         CAST(SUM(paid_amount) AS DECIMAL(28,2)) AS total_paid,
         CAST(SUM(reserve_amount) AS DECIMAL(28,2)) AS outstanding_reserve,
         CAST(SUM(total_incurred) AS DECIMAL(28,2)) AS total_incurred,
         AVG(CAST(claim_amount AS DOUBLE)) AS average_severity,
         quantile_cont(CAST(claim_amount AS DOUBLE), 0.5) AS median_severity,
         quantile_cont(CAST(claim_amount AS DOUBLE), 0.9) AS p90_severity,
         AVG(CAST(settlement_days AS DOUBLE)) AS average_settlement_days,
         quantile_cont(CAST(settlement_days AS DOUBLE), 0.5) AS median_settlement_days,
         quantile_cont(CAST(settlement_days AS DOUBLE), 0.9) AS p90_settlement_days,
         SUM(sla_met_flag) AS sla, SUM(reopened_flag) AS reopen, SUM(complaint_flag) AS complaint,
         SUM(fraud_referral_flag) AS referral,
         COUNT(*) FILTER (WHERE risk_key >= 3) AS high_risk_claims,
         COUNT(DISTINCT handler_key) AS active_handlers,
         AVG(CAST(reporting_delay_days AS DOUBLE)) AS average_reporting_delay,
         AVG(CAST(open_claim_age_days AS DOUBLE)) FILTER (WHERE is_open) AS average_open_age
  FROM o)
SELECT total_claims, open_claims, settled_claims, rejected_claims,
       CAST(total_claims AS DOUBLE) / NULLIF(policies, 0) AS claims_per_policy,
       total_claim_amount, total_approved, total_paid, outstanding_reserve, total_incurred,
       average_severity, median_severity, p90_severity,
       average_settlement_days, median_settlement_days, p90_settlement_days,
       CAST(sla AS DOUBLE) / NULLIF(total_claims, 0) AS sla_compliance,
       CAST(reopen AS DOUBLE) / NULLIF(total_claims, 0) AS reopen_rate,
       CAST(complaint AS DOUBLE) / NULLIF(total_claims, 0) AS complaint_rate,
       CAST(referral AS DOUBLE) / NULLIF(total_claims, 0) AS fraud_referral_rate,
       high_risk_claims, CAST(high_risk_claims AS DOUBLE) / NULLIF(total_claims, 0) AS high_risk_pct,
       active_handlers,
       CAST(total_claims AS DOUBLE) / NULLIF(active_handlers, 0) AS claims_per_handler,
       CAST(open_claims AS DOUBLE) / NULLIF(active_handlers, 0) AS open_claims_per_handler,
       average_reporting_delay, average_open_age
FROM a
