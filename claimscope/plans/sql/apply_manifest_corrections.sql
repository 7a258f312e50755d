-- Raw cells patched with the latest manifest correction per cell; <blank> clears a cell.
WITH p AS (
  SELECT raw_row_id, column_name, arg_max(corrected_value, seed_id) AS corrected_value
  FROM defect_manifest WHERE issue_type <> 'Duplicate Row' GROUP BY raw_row_id, column_name),
v AS (SELECT raw_row_id, column_name, CASE WHEN corrected_value = '<blank>' THEN NULL ELSE corrected_value END AS value FROM p)
SELECT r._raw_row_id,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_id') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_id') ELSE r.claim_id END AS claim_id,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_id') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_id') ELSE r.policy_id END AS policy_id,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'loss_date') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'loss_date') ELSE r.loss_date END AS loss_date,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'report_date') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'report_date') ELSE r.report_date END AS report_date,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assignment_date') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assignment_date') ELSE r.assignment_date END AS assignment_date,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assessment_date') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assessment_date') ELSE r.assessment_date END AS assessment_date,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'decision_date') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'decision_date') ELSE r.decision_date END AS decision_date,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_date') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_date') ELSE r.settlement_date END AS settlement_date,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product_key') ELSE r.product_key END AS product_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region_key') ELSE r.region_key END AS region_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type_key') ELSE r.claim_type_key END AS claim_type_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler_key') ELSE r.handler_key END AS handler_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel_key') ELSE r.channel_key END AS channel_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier_key') ELSE r.supplier_key END AS supplier_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'status_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'status_key') ELSE r.status_key END AS status_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_key') ELSE r.severity_key END AS severity_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_key') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_key') ELSE r.risk_key END AS risk_key,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product') ELSE r.product END AS product,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region') ELSE r.region END AS region,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type') ELSE r.claim_type END AS claim_type,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler') ELSE r.handler END AS handler,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel') ELSE r.channel END AS channel,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier') ELSE r.supplier END AS supplier,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_status') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_status') ELSE r.claim_status END AS claim_status,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_amount') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_amount') ELSE r.claim_amount END AS claim_amount,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'approved_amount') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'approved_amount') ELSE r.approved_amount END AS approved_amount,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'paid_amount') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'paid_amount') ELSE r.paid_amount END AS paid_amount,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reserve_amount') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reserve_amount') ELSE r.reserve_amount END AS reserve_amount,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'total_incurred') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'total_incurred') ELSE r.total_incurred END AS total_incurred,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_risk_score') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_risk_score') ELSE r.fraud_risk_score END AS fraud_risk_score,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_referral_flag') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_referral_flag') ELSE r.fraud_referral_flag END AS fraud_referral_flag,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'synthetic_fraud_target_flag') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'synthetic_fraud_target_flag') ELSE r.synthetic_fraud_target_flag END AS synthetic_fraud_target_flag,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_rank_percentile') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_rank_percentile') ELSE r.risk_rank_percentile END AS risk_rank_percentile,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'review_priority') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'review_priority') ELSE r.review_priority END AS review_priority,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reopened_flag') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reopened_flag') ELSE r.reopened_flag END AS reopened_flag,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'complaint_flag') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'complaint_flag') ELSE r.complaint_flag END AS complaint_flag,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'documentation_missing_flag') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'documentation_missing_flag') ELSE r.documentation_missing_flag END AS documentation_missing_flag,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_target_days') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_target_days') ELSE r.sla_target_days END AS sla_target_days,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_days') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_days') ELSE r.settlement_days END AS settlement_days,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_met_flag') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_met_flag') ELSE r.sla_met_flag END AS sla_met_flag,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reporting_delay_days') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reporting_delay_days') ELSE r.reporting_delay_days END AS reporting_delay_days,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'prior_claims_count') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'prior_claims_count') ELSE r.prior_claims_count END AS prior_claims_count,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_tenure_months') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_tenure_months') ELSE r.policy_tenure_months END AS policy_tenure_months,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_complexity') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_complexity') ELSE r.claim_complexity END AS claim_complexity,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_band') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_band') ELSE r.severity_band END AS severity_band,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_band') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_band') ELSE r.risk_band END AS risk_band,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'open_claim_age_days') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'open_claim_age_days') ELSE r.open_claim_age_days END AS open_claim_age_days,
  CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'ingestion_batch') THEN (SELECT value FROM v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'ingestion_batch') ELSE r.ingestion_batch END AS ingestion_batch
FROM claims_raw r
