-- The raw extract typed by column name; unparseable cells become null.
SELECT
  _raw_row_id AS _raw_row_id,
  claim_id AS claim_id,
  policy_id AS policy_id,
  CASE WHEN regexp_full_match(loss_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loss_date AS DATE) END AS loss_date,
  CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date AS DATE) END AS report_date,
  CASE WHEN regexp_full_match(assignment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(assignment_date AS DATE) END AS assignment_date,
  CASE WHEN regexp_full_match(assessment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(assessment_date AS DATE) END AS assessment_date,
  CASE WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(decision_date AS DATE) END AS decision_date,
  CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(settlement_date AS DATE) END AS settlement_date,
  CASE WHEN regexp_full_match(product_key, '-?[0-9]+') THEN TRY_CAST(product_key AS INTEGER) WHEN regexp_full_match(product_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(product_key, '.', 1) AS INTEGER) END AS product_key,
  CASE WHEN regexp_full_match(region_key, '-?[0-9]+') THEN TRY_CAST(region_key AS INTEGER) WHEN regexp_full_match(region_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(region_key, '.', 1) AS INTEGER) END AS region_key,
  CASE WHEN regexp_full_match(claim_type_key, '-?[0-9]+') THEN TRY_CAST(claim_type_key AS INTEGER) WHEN regexp_full_match(claim_type_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(claim_type_key, '.', 1) AS INTEGER) END AS claim_type_key,
  CASE WHEN regexp_full_match(handler_key, '-?[0-9]+') THEN TRY_CAST(handler_key AS INTEGER) WHEN regexp_full_match(handler_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(handler_key, '.', 1) AS INTEGER) END AS handler_key,
  CASE WHEN regexp_full_match(channel_key, '-?[0-9]+') THEN TRY_CAST(channel_key AS INTEGER) WHEN regexp_full_match(channel_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(channel_key, '.', 1) AS INTEGER) END AS channel_key,
  CASE WHEN regexp_full_match(supplier_key, '-?[0-9]+') THEN TRY_CAST(supplier_key AS INTEGER) WHEN regexp_full_match(supplier_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(supplier_key, '.', 1) AS INTEGER) END AS supplier_key,
  CASE WHEN regexp_full_match(status_key, '-?[0-9]+') THEN TRY_CAST(status_key AS INTEGER) WHEN regexp_full_match(status_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(status_key, '.', 1) AS INTEGER) END AS status_key,
  CASE WHEN regexp_full_match(severity_key, '-?[0-9]+') THEN TRY_CAST(severity_key AS INTEGER) WHEN regexp_full_match(severity_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(severity_key, '.', 1) AS INTEGER) END AS severity_key,
  CASE WHEN regexp_full_match(risk_key, '-?[0-9]+') THEN TRY_CAST(risk_key AS INTEGER) WHEN regexp_full_match(risk_key, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(risk_key, '.', 1) AS INTEGER) END AS risk_key,
  product AS product,
  region AS region,
  claim_type AS claim_type,
  handler AS handler,
  channel AS channel,
  supplier AS supplier,
  claim_status AS claim_status,
  CASE WHEN regexp_full_match(claim_amount, '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(claim_amount AS DECIMAL(18,2)) END AS claim_amount,
  CASE WHEN regexp_full_match(approved_amount, '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(approved_amount AS DECIMAL(18,2)) END AS approved_amount,
  CASE WHEN regexp_full_match(paid_amount, '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(paid_amount AS DECIMAL(18,2)) END AS paid_amount,
  CASE WHEN regexp_full_match(reserve_amount, '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(reserve_amount AS DECIMAL(18,2)) END AS reserve_amount,
  CASE WHEN regexp_full_match(total_incurred, '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(total_incurred AS DECIMAL(18,2)) END AS total_incurred,
  CASE WHEN regexp_full_match(fraud_risk_score, '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(fraud_risk_score AS DECIMAL(5,2)) END AS fraud_risk_score,
  CASE WHEN regexp_full_match(fraud_referral_flag, '-?[0-9]+') THEN TRY_CAST(fraud_referral_flag AS INTEGER) WHEN regexp_full_match(fraud_referral_flag, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(fraud_referral_flag, '.', 1) AS INTEGER) END AS fraud_referral_flag,
  CASE WHEN regexp_full_match(synthetic_fraud_target_flag, '-?[0-9]+') THEN TRY_CAST(synthetic_fraud_target_flag AS INTEGER) WHEN regexp_full_match(synthetic_fraud_target_flag, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(synthetic_fraud_target_flag, '.', 1) AS INTEGER) END AS synthetic_fraud_target_flag,
  CASE WHEN regexp_full_match(risk_rank_percentile, '-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(risk_rank_percentile AS DOUBLE) END AS risk_rank_percentile,
  review_priority AS review_priority,
  CASE WHEN regexp_full_match(reopened_flag, '-?[0-9]+') THEN TRY_CAST(reopened_flag AS INTEGER) WHEN regexp_full_match(reopened_flag, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(reopened_flag, '.', 1) AS INTEGER) END AS reopened_flag,
  CASE WHEN regexp_full_match(complaint_flag, '-?[0-9]+') THEN TRY_CAST(complaint_flag AS INTEGER) WHEN regexp_full_match(complaint_flag, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(complaint_flag, '.', 1) AS INTEGER) END AS complaint_flag,
  CASE WHEN regexp_full_match(documentation_missing_flag, '-?[0-9]+') THEN TRY_CAST(documentation_missing_flag AS INTEGER) WHEN regexp_full_match(documentation_missing_flag, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(documentation_missing_flag, '.', 1) AS INTEGER) END AS documentation_missing_flag,
  CASE WHEN regexp_full_match(sla_target_days, '-?[0-9]+') THEN TRY_CAST(sla_target_days AS INTEGER) WHEN regexp_full_match(sla_target_days, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(sla_target_days, '.', 1) AS INTEGER) END AS sla_target_days,
  CASE WHEN regexp_full_match(settlement_days, '-?[0-9]+') THEN TRY_CAST(settlement_days AS INTEGER) WHEN regexp_full_match(settlement_days, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(settlement_days, '.', 1) AS INTEGER) END AS settlement_days,
  CASE WHEN regexp_full_match(sla_met_flag, '-?[0-9]+') THEN TRY_CAST(sla_met_flag AS INTEGER) WHEN regexp_full_match(sla_met_flag, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(sla_met_flag, '.', 1) AS INTEGER) END AS sla_met_flag,
  CASE WHEN regexp_full_match(reporting_delay_days, '-?[0-9]+') THEN TRY_CAST(reporting_delay_days AS INTEGER) WHEN regexp_full_match(reporting_delay_days, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(reporting_delay_days, '.', 1) AS INTEGER) END AS reporting_delay_days,
  CASE WHEN regexp_full_match(prior_claims_count, '-?[0-9]+') THEN TRY_CAST(prior_claims_count AS INTEGER) WHEN regexp_full_match(prior_claims_count, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(prior_claims_count, '.', 1) AS INTEGER) END AS prior_claims_count,
  CASE WHEN regexp_full_match(policy_tenure_months, '-?[0-9]+') THEN TRY_CAST(policy_tenure_months AS INTEGER) WHEN regexp_full_match(policy_tenure_months, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(policy_tenure_months, '.', 1) AS INTEGER) END AS policy_tenure_months,
  claim_complexity AS claim_complexity,
  severity_band AS severity_band,
  risk_band AS risk_band,
  CASE WHEN regexp_full_match(open_claim_age_days, '-?[0-9]+') THEN TRY_CAST(open_claim_age_days AS INTEGER) WHEN regexp_full_match(open_claim_age_days, '-?[0-9]+\.0*') THEN TRY_CAST(split_part(open_claim_age_days, '.', 1) AS INTEGER) END AS open_claim_age_days,
  ingestion_batch AS ingestion_batch
FROM claims_raw
