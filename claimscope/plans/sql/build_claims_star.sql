-- The claims fact published from the raw extract: drop listed copies, patch, keep the first row per claim, type.
WITH star_p AS (
  SELECT raw_row_id, column_name, arg_max(corrected_value, seed_id) AS corrected_value
  FROM defect_manifest WHERE issue_type <> 'Duplicate Row' GROUP BY raw_row_id, column_name),
star_v AS (SELECT raw_row_id, column_name, CASE WHEN corrected_value = '<blank>' THEN NULL ELSE corrected_value END AS value FROM star_p),
star_kept AS (
  SELECT * FROM claims_raw
  WHERE _raw_row_id NOT IN (SELECT raw_row_id FROM defect_manifest WHERE issue_type = 'Duplicate Row' AND raw_row_id IS NOT NULL)),
star_patched AS (
  SELECT r._raw_row_id,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_id') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_id') ELSE r.claim_id END AS claim_id,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_id') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_id') ELSE r.policy_id END AS policy_id,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'loss_date') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'loss_date') ELSE r.loss_date END AS loss_date,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'report_date') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'report_date') ELSE r.report_date END AS report_date,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assignment_date') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assignment_date') ELSE r.assignment_date END AS assignment_date,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assessment_date') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'assessment_date') ELSE r.assessment_date END AS assessment_date,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'decision_date') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'decision_date') ELSE r.decision_date END AS decision_date,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_date') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_date') ELSE r.settlement_date END AS settlement_date,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product_key') ELSE r.product_key END AS product_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region_key') ELSE r.region_key END AS region_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type_key') ELSE r.claim_type_key END AS claim_type_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler_key') ELSE r.handler_key END AS handler_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel_key') ELSE r.channel_key END AS channel_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier_key') ELSE r.supplier_key END AS supplier_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'status_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'status_key') ELSE r.status_key END AS status_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_key') ELSE r.severity_key END AS severity_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_key') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_key') ELSE r.risk_key END AS risk_key,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'product') ELSE r.product END AS product,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'region') ELSE r.region END AS region,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_type') ELSE r.claim_type END AS claim_type,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'handler') ELSE r.handler END AS handler,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'channel') ELSE r.channel END AS channel,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'supplier') ELSE r.supplier END AS supplier,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_status') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_status') ELSE r.claim_status END AS claim_status,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_amount') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_amount') ELSE r.claim_amount END AS claim_amount,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'approved_amount') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'approved_amount') ELSE r.approved_amount END AS approved_amount,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'paid_amount') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'paid_amount') ELSE r.paid_amount END AS paid_amount,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reserve_amount') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reserve_amount') ELSE r.reserve_amount END AS reserve_amount,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'total_incurred') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'total_incurred') ELSE r.total_incurred END AS total_incurred,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_risk_score') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_risk_score') ELSE r.fraud_risk_score END AS fraud_risk_score,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_referral_flag') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'fraud_referral_flag') ELSE r.fraud_referral_flag END AS fraud_referral_flag,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'synthetic_fraud_target_flag') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'synthetic_fraud_target_flag') ELSE r.synthetic_fraud_target_flag END AS synthetic_fraud_target_flag,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_rank_percentile') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_rank_percentile') ELSE r.risk_rank_percentile END AS risk_rank_percentile,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'review_priority') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'review_priority') ELSE r.review_priority END AS review_priority,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reopened_flag') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reopened_flag') ELSE r.reopened_flag END AS reopened_flag,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'complaint_flag') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'complaint_flag') ELSE r.complaint_flag END AS complaint_flag,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'documentation_missing_flag') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'documentation_missing_flag') ELSE r.documentation_missing_flag END AS documentation_missing_flag,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_target_days') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_target_days') ELSE r.sla_target_days END AS sla_target_days,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_days') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'settlement_days') ELSE r.settlement_days END AS settlement_days,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_met_flag') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'sla_met_flag') ELSE r.sla_met_flag END AS sla_met_flag,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reporting_delay_days') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'reporting_delay_days') ELSE r.reporting_delay_days END AS reporting_delay_days,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'prior_claims_count') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'prior_claims_count') ELSE r.prior_claims_count END AS prior_claims_count,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_tenure_months') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'policy_tenure_months') ELSE r.policy_tenure_months END AS policy_tenure_months,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_complexity') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'claim_complexity') ELSE r.claim_complexity END AS claim_complexity,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_band') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'severity_band') ELSE r.severity_band END AS severity_band,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_band') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'risk_band') ELSE r.risk_band END AS risk_band,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'open_claim_age_days') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'open_claim_age_days') ELSE r.open_claim_age_days END AS open_claim_age_days,
    CASE WHEN EXISTS (SELECT 1 FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'ingestion_batch') THEN (SELECT value FROM star_v v WHERE v.raw_row_id = r._raw_row_id AND v.column_name = 'ingestion_batch') ELSE r.ingestion_batch END AS ingestion_batch
  FROM star_kept r),
star_first AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY _raw_row_id) AS rn FROM star_patched)
  WHERE rn = 1),
star_typed AS (
  SELECT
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
  FROM star_first),
star AS (
  SELECT
    claim_id AS claim_id,
    policy_id AS policy_id,
    loss_date AS loss_date,
    report_date AS report_date,
    assignment_date AS assignment_date,
    assessment_date AS assessment_date,
    decision_date AS decision_date,
    settlement_date AS settlement_date,
    CAST(strftime(loss_date, '%Y%m%d') AS INTEGER) AS loss_date_key,
    CAST(strftime(report_date, '%Y%m%d') AS INTEGER) AS report_date_key,
    COALESCE(CAST(strftime(settlement_date, '%Y%m%d') AS INTEGER), 0) AS settlement_date_key,
    product_key AS product_key,
    region_key AS region_key,
    claim_type_key AS claim_type_key,
    handler_key AS handler_key,
    channel_key AS channel_key,
    supplier_key AS supplier_key,
    status_key AS status_key,
    severity_key AS severity_key,
    risk_key AS risk_key,
    claim_amount AS claim_amount,
    approved_amount AS approved_amount,
    paid_amount AS paid_amount,
    reserve_amount AS reserve_amount,
    total_incurred AS total_incurred,
    fraud_risk_score AS fraud_risk_score,
    fraud_referral_flag AS fraud_referral_flag,
    synthetic_fraud_target_flag AS synthetic_fraud_target_flag,
    risk_rank_percentile AS risk_rank_percentile,
    review_priority AS review_priority,
    reopened_flag AS reopened_flag,
    complaint_flag AS complaint_flag,
    documentation_missing_flag AS documentation_missing_flag,
    sla_target_days AS sla_target_days,
    settlement_days AS settlement_days,
    sla_met_flag AS sla_met_flag,
    reporting_delay_days AS reporting_delay_days,
    prior_claims_count AS prior_claims_count,
    policy_tenure_months AS policy_tenure_months,
    claim_complexity AS claim_complexity,
    open_claim_age_days AS open_claim_age_days,
    CAST(date_diff('day', report_date, assignment_date) AS INTEGER) AS assignment_days,
    CAST(date_diff('day', assignment_date, assessment_date) AS INTEGER) AS assessment_days,
    CAST(date_diff('day', assessment_date, decision_date) AS INTEGER) AS decision_days,
    claim_status AS lifecycle_stage,
    ingestion_batch AS ingestion_batch
  FROM star_typed)
SELECT * FROM star
