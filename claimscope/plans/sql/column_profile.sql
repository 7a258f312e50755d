-- Per fact column: type, the value on the row with the smallest claim id, null count.
SELECT 'claim_id' AS column_name, 'string' AS data_type,
       arg_min(CAST(claim_id AS VARCHAR), claim_id) FILTER (WHERE claim_id IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE claim_id IS NULL) AS null_count, COUNT(*) FILTER (WHERE claim_id IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'policy_id' AS column_name, 'string' AS data_type,
       arg_min(CAST(policy_id AS VARCHAR), claim_id) FILTER (WHERE policy_id IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE policy_id IS NULL) AS null_count, COUNT(*) FILTER (WHERE policy_id IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'loss_date' AS column_name, 'date' AS data_type,
       arg_min(CAST(loss_date AS VARCHAR), claim_id) FILTER (WHERE loss_date IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE loss_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE loss_date IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'report_date' AS column_name, 'date' AS data_type,
       arg_min(CAST(report_date AS VARCHAR), claim_id) FILTER (WHERE report_date IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE report_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE report_date IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'assignment_date' AS column_name, 'date' AS data_type,
       arg_min(CAST(assignment_date AS VARCHAR), claim_id) FILTER (WHERE assignment_date IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE assignment_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE assignment_date IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'assessment_date' AS column_name, 'date' AS data_type,
       arg_min(CAST(assessment_date AS VARCHAR), claim_id) FILTER (WHERE assessment_date IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE assessment_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE assessment_date IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'decision_date' AS column_name, 'date' AS data_type,
       arg_min(CAST(decision_date AS VARCHAR), claim_id) FILTER (WHERE decision_date IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE decision_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE decision_date IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'settlement_date' AS column_name, 'date' AS data_type,
       arg_min(CAST(settlement_date AS VARCHAR), claim_id) FILTER (WHERE settlement_date IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE settlement_date IS NULL) AS null_count, COUNT(*) FILTER (WHERE settlement_date IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'loss_date_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(loss_date_key AS VARCHAR), claim_id) FILTER (WHERE loss_date_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE loss_date_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE loss_date_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'report_date_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(report_date_key AS VARCHAR), claim_id) FILTER (WHERE report_date_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE report_date_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE report_date_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'settlement_date_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(settlement_date_key AS VARCHAR), claim_id) FILTER (WHERE settlement_date_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE settlement_date_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE settlement_date_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'product_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(product_key AS VARCHAR), claim_id) FILTER (WHERE product_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE product_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE product_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'region_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(region_key AS VARCHAR), claim_id) FILTER (WHERE region_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE region_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE region_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'claim_type_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(claim_type_key AS VARCHAR), claim_id) FILTER (WHERE claim_type_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE claim_type_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE claim_type_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'handler_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(handler_key AS VARCHAR), claim_id) FILTER (WHERE handler_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE handler_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE handler_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'channel_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(channel_key AS VARCHAR), claim_id) FILTER (WHERE channel_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE channel_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE channel_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'supplier_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(supplier_key AS VARCHAR), claim_id) FILTER (WHERE supplier_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE supplier_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE supplier_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'status_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(status_key AS VARCHAR), claim_id) FILTER (WHERE status_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE status_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE status_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'severity_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(severity_key AS VARCHAR), claim_id) FILTER (WHERE severity_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE severity_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE severity_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'risk_key' AS column_name, 'int' AS data_type,
       arg_min(CAST(risk_key AS VARCHAR), claim_id) FILTER (WHERE risk_key IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE risk_key IS NULL) AS null_count, COUNT(*) FILTER (WHERE risk_key IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'claim_amount' AS column_name, 'decimal(18,2)' AS data_type,
       arg_min(CAST(claim_amount AS VARCHAR), claim_id) FILTER (WHERE claim_amount IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE claim_amount IS NULL) AS null_count, COUNT(*) FILTER (WHERE claim_amount IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'approved_amount' AS column_name, 'decimal(18,2)' AS data_type,
       arg_min(CAST(approved_amount AS VARCHAR), claim_id) FILTER (WHERE approved_amount IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE approved_amount IS NULL) AS null_count, COUNT(*) FILTER (WHERE approved_amount IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'paid_amount' AS column_name, 'decimal(18,2)' AS data_type,
       arg_min(CAST(paid_amount AS VARCHAR), claim_id) FILTER (WHERE paid_amount IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE paid_amount IS NULL) AS null_count, COUNT(*) FILTER (WHERE paid_amount IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'reserve_amount' AS column_name, 'decimal(18,2)' AS data_type,
       arg_min(CAST(reserve_amount AS VARCHAR), claim_id) FILTER (WHERE reserve_amount IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE reserve_amount IS NULL) AS null_count, COUNT(*) FILTER (WHERE reserve_amount IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'total_incurred' AS column_name, 'decimal(18,2)' AS data_type,
       arg_min(CAST(total_incurred AS VARCHAR), claim_id) FILTER (WHERE total_incurred IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE total_incurred IS NULL) AS null_count, COUNT(*) FILTER (WHERE total_incurred IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'fraud_risk_score' AS column_name, 'decimal(5,2)' AS data_type,
       arg_min(CAST(fraud_risk_score AS VARCHAR), claim_id) FILTER (WHERE fraud_risk_score IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE fraud_risk_score IS NULL) AS null_count, COUNT(*) FILTER (WHERE fraud_risk_score IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'fraud_referral_flag' AS column_name, 'int' AS data_type,
       arg_min(CAST(fraud_referral_flag AS VARCHAR), claim_id) FILTER (WHERE fraud_referral_flag IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE fraud_referral_flag IS NULL) AS null_count, COUNT(*) FILTER (WHERE fraud_referral_flag IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'synthetic_fraud_target_flag' AS column_name, 'int' AS data_type,
       arg_min(CAST(synthetic_fraud_target_flag AS VARCHAR), claim_id) FILTER (WHERE synthetic_fraud_target_flag IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE synthetic_fraud_target_flag IS NULL) AS null_count, COUNT(*) FILTER (WHERE synthetic_fraud_target_flag IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'risk_rank_percentile' AS column_name, 'double' AS data_type,
       arg_min(CAST(risk_rank_percentile AS VARCHAR), claim_id) FILTER (WHERE risk_rank_percentile IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE risk_rank_percentile IS NULL) AS null_count, COUNT(*) FILTER (WHERE risk_rank_percentile IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'review_priority' AS column_name, 'string' AS data_type,
       arg_min(CAST(review_priority AS VARCHAR), claim_id) FILTER (WHERE review_priority IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE review_priority IS NULL) AS null_count, COUNT(*) FILTER (WHERE review_priority IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'reopened_flag' AS column_name, 'int' AS data_type,
       arg_min(CAST(reopened_flag AS VARCHAR), claim_id) FILTER (WHERE reopened_flag IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE reopened_flag IS NULL) AS null_count, COUNT(*) FILTER (WHERE reopened_flag IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'complaint_flag' AS column_name, 'int' AS data_type,
       arg_min(CAST(complaint_flag AS VARCHAR), claim_id) FILTER (WHERE complaint_flag IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE complaint_flag IS NULL) AS null_count, COUNT(*) FILTER (WHERE complaint_flag IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'documentation_missing_flag' AS column_name, 'int' AS data_type,
       arg_min(CAST(documentation_missing_flag AS VARCHAR), claim_id) FILTER (WHERE documentation_missing_flag IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE documentation_missing_flag IS NULL) AS null_count, COUNT(*) FILTER (WHERE documentation_missing_flag IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'sla_target_days' AS column_name, 'int' AS data_type,
       arg_min(CAST(sla_target_days AS VARCHAR), claim_id) FILTER (WHERE sla_target_days IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE sla_target_days IS NULL) AS null_count, COUNT(*) FILTER (WHERE sla_target_days IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'settlement_days' AS column_name, 'int' AS data_type,
       arg_min(CAST(settlement_days AS VARCHAR), claim_id) FILTER (WHERE settlement_days IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE settlement_days IS NULL) AS null_count, COUNT(*) FILTER (WHERE settlement_days IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'sla_met_flag' AS column_name, 'int' AS data_type,
       arg_min(CAST(sla_met_flag AS VARCHAR), claim_id) FILTER (WHERE sla_met_flag IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE sla_met_flag IS NULL) AS null_count, COUNT(*) FILTER (WHERE sla_met_flag IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'reporting_delay_days' AS column_name, 'int' AS data_type,
       arg_min(CAST(reporting_delay_days AS VARCHAR), claim_id) FILTER (WHERE reporting_delay_days IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE reporting_delay_days IS NULL) AS null_count, COUNT(*) FILTER (WHERE reporting_delay_days IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'prior_claims_count' AS column_name, 'int' AS data_type,
       arg_min(CAST(prior_claims_count AS VARCHAR), claim_id) FILTER (WHERE prior_claims_count IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE prior_claims_count IS NULL) AS null_count, COUNT(*) FILTER (WHERE prior_claims_count IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'policy_tenure_months' AS column_name, 'int' AS data_type,
       arg_min(CAST(policy_tenure_months AS VARCHAR), claim_id) FILTER (WHERE policy_tenure_months IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE policy_tenure_months IS NULL) AS null_count, COUNT(*) FILTER (WHERE policy_tenure_months IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'claim_complexity' AS column_name, 'string' AS data_type,
       arg_min(CAST(claim_complexity AS VARCHAR), claim_id) FILTER (WHERE claim_complexity IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE claim_complexity IS NULL) AS null_count, COUNT(*) FILTER (WHERE claim_complexity IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'open_claim_age_days' AS column_name, 'int' AS data_type,
       arg_min(CAST(open_claim_age_days AS VARCHAR), claim_id) FILTER (WHERE open_claim_age_days IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE open_claim_age_days IS NULL) AS null_count, COUNT(*) FILTER (WHERE open_claim_age_days IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'assignment_days' AS column_name, 'int' AS data_type,
       arg_min(CAST(assignment_days AS VARCHAR), claim_id) FILTER (WHERE assignment_days IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE assignment_days IS NULL) AS null_count, COUNT(*) FILTER (WHERE assignment_days IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'assessment_days' AS column_name, 'int' AS data_type,
       arg_min(CAST(assessment_days AS VARCHAR), claim_id) FILTER (WHERE assessment_days IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE assessment_days IS NULL) AS null_count, COUNT(*) FILTER (WHERE assessment_days IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'decision_days' AS column_name, 'int' AS data_type,
       arg_min(CAST(decision_days AS VARCHAR), claim_id) FILTER (WHERE decision_days IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE decision_days IS NULL) AS null_count, COUNT(*) FILTER (WHERE decision_days IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'lifecycle_stage' AS column_name, 'string' AS data_type,
       arg_min(CAST(lifecycle_stage AS VARCHAR), claim_id) FILTER (WHERE lifecycle_stage IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE lifecycle_stage IS NULL) AS null_count, COUNT(*) FILTER (WHERE lifecycle_stage IS NULL) > 0 AS has_nulls
FROM fact_claims
UNION ALL
SELECT 'ingestion_batch' AS column_name, 'string' AS data_type,
       arg_min(CAST(ingestion_batch AS VARCHAR), claim_id) FILTER (WHERE ingestion_batch IS NOT NULL AND claim_id IS NOT NULL) AS example,
       COUNT(*) FILTER (WHERE ingestion_batch IS NULL) AS null_count, COUNT(*) FILTER (WHERE ingestion_batch IS NULL) > 0 AS has_nulls
FROM fact_claims
