-- Fact rows with positive amount, non-negative incurred and ordered dates, one per claim.
SELECT DISTINCT claim_id, policy_id, loss_date, report_date, claim_amount, paid_amount, reserve_amount, total_incurred,
       CAST(date_diff('day', loss_date, report_date) AS INTEGER) AS reporting_delay_check
FROM fact_claims
WHERE claim_amount > 0 AND total_incurred >= 0 AND report_date >= loss_date
