-- Manifest rows confirmed against the raw extract, numbered DQ-00001... in seed id order.
WITH c AS (SELECT claim_id, COUNT(*) AS copies FROM claims_raw GROUP BY claim_id),
j AS (
  SELECT m.*, r._raw_row_id AS found, r.loss_date AS loss, CASE m.column_name WHEN 'claim_id' THEN r.claim_id WHEN 'policy_id' THEN r.policy_id WHEN 'loss_date' THEN r.loss_date WHEN 'report_date' THEN r.report_date WHEN 'assignment_date' THEN r.assignment_date WHEN 'assessment_date' THEN r.assessment_date WHEN 'decision_date' THEN r.decision_date WHEN 'settlement_date' THEN r.settlement_date WHEN 'product_key' THEN r.product_key WHEN 'region_key' THEN r.region_key WHEN 'claim_type_key' THEN r.claim_type_key WHEN 'handler_key' THEN r.handler_key WHEN 'channel_key' THEN r.channel_key WHEN 'supplier_key' THEN r.supplier_key WHEN 'status_key' THEN r.status_key WHEN 'severity_key' THEN r.severity_key WHEN 'risk_key' THEN r.risk_key WHEN 'product' THEN r.product WHEN 'region' THEN r.region WHEN 'claim_type' THEN r.claim_type WHEN 'handler' THEN r.handler WHEN 'channel' THEN r.channel WHEN 'supplier' THEN r.supplier WHEN 'claim_status' THEN r.claim_status WHEN 'claim_amount' THEN r.claim_amount WHEN 'approved_amount' THEN r.approved_amount WHEN 'paid_amount' THEN r.paid_amount WHEN 'reserve_amount' THEN r.reserve_amount WHEN 'total_incurred' THEN r.total_incurred WHEN 'fraud_risk_score' THEN r.fraud_risk_score WHEN 'fraud_referral_flag' THEN r.fraud_referral_flag WHEN 'synthetic_fraud_target_flag' THEN r.synthetic_fraud_target_flag WHEN 'risk_rank_percentile' THEN r.risk_rank_percentile WHEN 'review_priority' THEN r.review_priority WHEN 'reopened_flag' THEN r.reopened_flag WHEN 'complaint_flag' THEN r.complaint_flag WHEN 'documentation_missing_flag' THEN r.documentation_missing_flag WHEN 'sla_target_days' THEN r.sla_target_days WHEN 'settlement_days' THEN r.settlement_days WHEN 'sla_met_flag' THEN r.sla_met_flag WHEN 'reporting_delay_days' THEN r.reporting_delay_days WHEN 'prior_claims_count' THEN r.prior_claims_count WHEN 'policy_tenure_months' THEN r.policy_tenure_months WHEN 'claim_complexity' THEN r.claim_complexity WHEN 'severity_band' THEN r.severity_band WHEN 'risk_band' THEN r.risk_band WHEN 'open_claim_age_days' THEN r.open_claim_age_days WHEN 'ingestion_batch' THEN r.ingestion_batch END AS v, c.copies
  FROM defect_manifest m LEFT JOIN claims_raw r ON m.raw_row_id = r._raw_row_id
  LEFT JOIN c ON r.claim_id = c.claim_id),
k AS (SELECT * FROM j WHERE found IS NOT NULL AND (CASE issue_type WHEN 'Missing Region' THEN (v IS NULL OR regexp_full_match(v, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) WHEN 'Missing Claim Amount' THEN (v IS NULL OR regexp_full_match(v, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) WHEN 'Negative Claim Amount' THEN COALESCE((CASE WHEN regexp_full_match(regexp_replace(v, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) < 0, FALSE) WHEN 'Blank Channel' THEN (v IS NULL OR regexp_full_match(v, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) WHEN 'Inconsistent Region Naming' THEN NOT (v IS NULL OR regexp_full_match(v, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND NOT COALESCE(v IN (SELECT region FROM dim_region), FALSE) WHEN 'Inconsistent Claim Status' THEN NOT (v IS NULL OR regexp_full_match(v, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND NOT COALESCE(v IN (SELECT claim_status FROM dim_status), FALSE) WHEN 'Incorrect Date Ordering' THEN COALESCE((CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v AS DATE) END) < (CASE WHEN regexp_full_match(loss, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loss AS DATE) END), FALSE) WHEN 'Future Settlement Date' THEN COALESCE((CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v AS DATE) END) > DATE '2026-08-31', FALSE) WHEN 'Whitespace' THEN COALESCE(regexp_matches(v, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'), FALSE) WHEN 'Mixed Capitalization' THEN (NOT COALESCE(v IN (SELECT claim_type FROM dim_claim_type), FALSE) AND COALESCE(lower(v) IN (SELECT lower(claim_type) FROM dim_claim_type), FALSE)) WHEN 'Invalid Claim Type' THEN (NOT COALESCE(v IN (SELECT claim_type FROM dim_claim_type), FALSE) AND NOT COALESCE(lower(v) IN (SELECT lower(claim_type) FROM dim_claim_type), FALSE)) WHEN 'Duplicate Row' THEN COALESCE(copies > 1, FALSE) ELSE FALSE END))
SELECT printf('DQ-%05d', ROW_NUMBER() OVER (ORDER BY seed_id, raw_row_id)) AS issue_id, claim_id, issue_type, severity,
       original_value, corrected_value, resolution
FROM k
