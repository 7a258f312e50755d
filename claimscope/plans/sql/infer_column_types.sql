-- A model type per raw column from all of its values; dates, money and scores overridden.
SELECT '_raw_row_id' AS column_name, 'int64' AS inferred_type
UNION ALL
SELECT 'claim_id', CASE WHEN COUNT(*) FILTER (WHERE (claim_id IS NOT NULL AND claim_id <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (claim_id IS NOT NULL AND claim_id <> '') AND NOT regexp_full_match(claim_id, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (claim_id IS NOT NULL AND claim_id <> '') OR claim_id IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (claim_id IS NOT NULL AND claim_id <> '') AND NOT regexp_full_match(claim_id, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (claim_id IS NOT NULL AND claim_id <> '') AND NOT regexp_full_match(claim_id, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'policy_id', CASE WHEN COUNT(*) FILTER (WHERE (policy_id IS NOT NULL AND policy_id <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (policy_id IS NOT NULL AND policy_id <> '') AND NOT regexp_full_match(policy_id, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (policy_id IS NOT NULL AND policy_id <> '') OR policy_id IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (policy_id IS NOT NULL AND policy_id <> '') AND NOT regexp_full_match(policy_id, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (policy_id IS NOT NULL AND policy_id <> '') AND NOT regexp_full_match(policy_id, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'loss_date' AS column_name, 'dateTime' AS inferred_type
UNION ALL
SELECT 'report_date' AS column_name, 'dateTime' AS inferred_type
UNION ALL
SELECT 'assignment_date' AS column_name, 'dateTime' AS inferred_type
UNION ALL
SELECT 'assessment_date' AS column_name, 'dateTime' AS inferred_type
UNION ALL
SELECT 'decision_date' AS column_name, 'dateTime' AS inferred_type
UNION ALL
SELECT 'settlement_date' AS column_name, 'dateTime' AS inferred_type
UNION ALL
SELECT 'product_key', CASE WHEN COUNT(*) FILTER (WHERE (product_key IS NOT NULL AND product_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (product_key IS NOT NULL AND product_key <> '') AND NOT regexp_full_match(product_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (product_key IS NOT NULL AND product_key <> '') OR product_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (product_key IS NOT NULL AND product_key <> '') AND NOT regexp_full_match(product_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (product_key IS NOT NULL AND product_key <> '') AND NOT regexp_full_match(product_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'region_key', CASE WHEN COUNT(*) FILTER (WHERE (region_key IS NOT NULL AND region_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (region_key IS NOT NULL AND region_key <> '') AND NOT regexp_full_match(region_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (region_key IS NOT NULL AND region_key <> '') OR region_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (region_key IS NOT NULL AND region_key <> '') AND NOT regexp_full_match(region_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (region_key IS NOT NULL AND region_key <> '') AND NOT regexp_full_match(region_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'claim_type_key', CASE WHEN COUNT(*) FILTER (WHERE (claim_type_key IS NOT NULL AND claim_type_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (claim_type_key IS NOT NULL AND claim_type_key <> '') AND NOT regexp_full_match(claim_type_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (claim_type_key IS NOT NULL AND claim_type_key <> '') OR claim_type_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (claim_type_key IS NOT NULL AND claim_type_key <> '') AND NOT regexp_full_match(claim_type_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (claim_type_key IS NOT NULL AND claim_type_key <> '') AND NOT regexp_full_match(claim_type_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'handler_key', CASE WHEN COUNT(*) FILTER (WHERE (handler_key IS NOT NULL AND handler_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (handler_key IS NOT NULL AND handler_key <> '') AND NOT regexp_full_match(handler_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (handler_key IS NOT NULL AND handler_key <> '') OR handler_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (handler_key IS NOT NULL AND handler_key <> '') AND NOT regexp_full_match(handler_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (handler_key IS NOT NULL AND handler_key <> '') AND NOT regexp_full_match(handler_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'channel_key', CASE WHEN COUNT(*) FILTER (WHERE (channel_key IS NOT NULL AND channel_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (channel_key IS NOT NULL AND channel_key <> '') AND NOT regexp_full_match(channel_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (channel_key IS NOT NULL AND channel_key <> '') OR channel_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (channel_key IS NOT NULL AND channel_key <> '') AND NOT regexp_full_match(channel_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (channel_key IS NOT NULL AND channel_key <> '') AND NOT regexp_full_match(channel_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'supplier_key', CASE WHEN COUNT(*) FILTER (WHERE (supplier_key IS NOT NULL AND supplier_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (supplier_key IS NOT NULL AND supplier_key <> '') AND NOT regexp_full_match(supplier_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (supplier_key IS NOT NULL AND supplier_key <> '') OR supplier_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (supplier_key IS NOT NULL AND supplier_key <> '') AND NOT regexp_full_match(supplier_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (supplier_key IS NOT NULL AND supplier_key <> '') AND NOT regexp_full_match(supplier_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'status_key', CASE WHEN COUNT(*) FILTER (WHERE (status_key IS NOT NULL AND status_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (status_key IS NOT NULL AND status_key <> '') AND NOT regexp_full_match(status_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (status_key IS NOT NULL AND status_key <> '') OR status_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (status_key IS NOT NULL AND status_key <> '') AND NOT regexp_full_match(status_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (status_key IS NOT NULL AND status_key <> '') AND NOT regexp_full_match(status_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'severity_key', CASE WHEN COUNT(*) FILTER (WHERE (severity_key IS NOT NULL AND severity_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (severity_key IS NOT NULL AND severity_key <> '') AND NOT regexp_full_match(severity_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (severity_key IS NOT NULL AND severity_key <> '') OR severity_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (severity_key IS NOT NULL AND severity_key <> '') AND NOT regexp_full_match(severity_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (severity_key IS NOT NULL AND severity_key <> '') AND NOT regexp_full_match(severity_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'risk_key', CASE WHEN COUNT(*) FILTER (WHERE (risk_key IS NOT NULL AND risk_key <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (risk_key IS NOT NULL AND risk_key <> '') AND NOT regexp_full_match(risk_key, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (risk_key IS NOT NULL AND risk_key <> '') OR risk_key IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (risk_key IS NOT NULL AND risk_key <> '') AND NOT regexp_full_match(risk_key, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (risk_key IS NOT NULL AND risk_key <> '') AND NOT regexp_full_match(risk_key, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'product', CASE WHEN COUNT(*) FILTER (WHERE (product IS NOT NULL AND product <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (product IS NOT NULL AND product <> '') AND NOT regexp_full_match(product, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (product IS NOT NULL AND product <> '') OR product IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (product IS NOT NULL AND product <> '') AND NOT regexp_full_match(product, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (product IS NOT NULL AND product <> '') AND NOT regexp_full_match(product, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'region', CASE WHEN COUNT(*) FILTER (WHERE (region IS NOT NULL AND region <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (region IS NOT NULL AND region <> '') AND NOT regexp_full_match(region, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (region IS NOT NULL AND region <> '') OR region IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (region IS NOT NULL AND region <> '') AND NOT regexp_full_match(region, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (region IS NOT NULL AND region <> '') AND NOT regexp_full_match(region, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'claim_type', CASE WHEN COUNT(*) FILTER (WHERE (claim_type IS NOT NULL AND claim_type <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (claim_type IS NOT NULL AND claim_type <> '') AND NOT regexp_full_match(claim_type, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (claim_type IS NOT NULL AND claim_type <> '') OR claim_type IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (claim_type IS NOT NULL AND claim_type <> '') AND NOT regexp_full_match(claim_type, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (claim_type IS NOT NULL AND claim_type <> '') AND NOT regexp_full_match(claim_type, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'handler', CASE WHEN COUNT(*) FILTER (WHERE (handler IS NOT NULL AND handler <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (handler IS NOT NULL AND handler <> '') AND NOT regexp_full_match(handler, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (handler IS NOT NULL AND handler <> '') OR handler IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (handler IS NOT NULL AND handler <> '') AND NOT regexp_full_match(handler, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (handler IS NOT NULL AND handler <> '') AND NOT regexp_full_match(handler, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'channel', CASE WHEN COUNT(*) FILTER (WHERE (channel IS NOT NULL AND channel <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (channel IS NOT NULL AND channel <> '') AND NOT regexp_full_match(channel, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (channel IS NOT NULL AND channel <> '') OR channel IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (channel IS NOT NULL AND channel <> '') AND NOT regexp_full_match(channel, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (channel IS NOT NULL AND channel <> '') AND NOT regexp_full_match(channel, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'supplier', CASE WHEN COUNT(*) FILTER (WHERE (supplier IS NOT NULL AND supplier <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (supplier IS NOT NULL AND supplier <> '') AND NOT regexp_full_match(supplier, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (supplier IS NOT NULL AND supplier <> '') OR supplier IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (supplier IS NOT NULL AND supplier <> '') AND NOT regexp_full_match(supplier, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (supplier IS NOT NULL AND supplier <> '') AND NOT regexp_full_match(supplier, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'claim_status', CASE WHEN COUNT(*) FILTER (WHERE (claim_status IS NOT NULL AND claim_status <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (claim_status IS NOT NULL AND claim_status <> '') AND NOT regexp_full_match(claim_status, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (claim_status IS NOT NULL AND claim_status <> '') OR claim_status IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (claim_status IS NOT NULL AND claim_status <> '') AND NOT regexp_full_match(claim_status, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (claim_status IS NOT NULL AND claim_status <> '') AND NOT regexp_full_match(claim_status, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'claim_amount' AS column_name, 'decimal' AS inferred_type
UNION ALL
SELECT 'approved_amount' AS column_name, 'decimal' AS inferred_type
UNION ALL
SELECT 'paid_amount' AS column_name, 'decimal' AS inferred_type
UNION ALL
SELECT 'reserve_amount' AS column_name, 'decimal' AS inferred_type
UNION ALL
SELECT 'total_incurred' AS column_name, 'decimal' AS inferred_type
UNION ALL
SELECT 'fraud_risk_score' AS column_name, 'double' AS inferred_type
UNION ALL
SELECT 'fraud_referral_flag', CASE WHEN COUNT(*) FILTER (WHERE (fraud_referral_flag IS NOT NULL AND fraud_referral_flag <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (fraud_referral_flag IS NOT NULL AND fraud_referral_flag <> '') AND NOT regexp_full_match(fraud_referral_flag, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (fraud_referral_flag IS NOT NULL AND fraud_referral_flag <> '') OR fraud_referral_flag IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (fraud_referral_flag IS NOT NULL AND fraud_referral_flag <> '') AND NOT regexp_full_match(fraud_referral_flag, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (fraud_referral_flag IS NOT NULL AND fraud_referral_flag <> '') AND NOT regexp_full_match(fraud_referral_flag, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'synthetic_fraud_target_flag', CASE WHEN COUNT(*) FILTER (WHERE (synthetic_fraud_target_flag IS NOT NULL AND synthetic_fraud_target_flag <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (synthetic_fraud_target_flag IS NOT NULL AND synthetic_fraud_target_flag <> '') AND NOT regexp_full_match(synthetic_fraud_target_flag, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (synthetic_fraud_target_flag IS NOT NULL AND synthetic_fraud_target_flag <> '') OR synthetic_fraud_target_flag IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (synthetic_fraud_target_flag IS NOT NULL AND synthetic_fraud_target_flag <> '') AND NOT regexp_full_match(synthetic_fraud_target_flag, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (synthetic_fraud_target_flag IS NOT NULL AND synthetic_fraud_target_flag <> '') AND NOT regexp_full_match(synthetic_fraud_target_flag, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'risk_rank_percentile' AS column_name, 'double' AS inferred_type
UNION ALL
SELECT 'review_priority', CASE WHEN COUNT(*) FILTER (WHERE (review_priority IS NOT NULL AND review_priority <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (review_priority IS NOT NULL AND review_priority <> '') AND NOT regexp_full_match(review_priority, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (review_priority IS NOT NULL AND review_priority <> '') OR review_priority IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (review_priority IS NOT NULL AND review_priority <> '') AND NOT regexp_full_match(review_priority, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (review_priority IS NOT NULL AND review_priority <> '') AND NOT regexp_full_match(review_priority, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'reopened_flag', CASE WHEN COUNT(*) FILTER (WHERE (reopened_flag IS NOT NULL AND reopened_flag <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (reopened_flag IS NOT NULL AND reopened_flag <> '') AND NOT regexp_full_match(reopened_flag, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (reopened_flag IS NOT NULL AND reopened_flag <> '') OR reopened_flag IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (reopened_flag IS NOT NULL AND reopened_flag <> '') AND NOT regexp_full_match(reopened_flag, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (reopened_flag IS NOT NULL AND reopened_flag <> '') AND NOT regexp_full_match(reopened_flag, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'complaint_flag', CASE WHEN COUNT(*) FILTER (WHERE (complaint_flag IS NOT NULL AND complaint_flag <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (complaint_flag IS NOT NULL AND complaint_flag <> '') AND NOT regexp_full_match(complaint_flag, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (complaint_flag IS NOT NULL AND complaint_flag <> '') OR complaint_flag IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (complaint_flag IS NOT NULL AND complaint_flag <> '') AND NOT regexp_full_match(complaint_flag, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (complaint_flag IS NOT NULL AND complaint_flag <> '') AND NOT regexp_full_match(complaint_flag, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'documentation_missing_flag', CASE WHEN COUNT(*) FILTER (WHERE (documentation_missing_flag IS NOT NULL AND documentation_missing_flag <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (documentation_missing_flag IS NOT NULL AND documentation_missing_flag <> '') AND NOT regexp_full_match(documentation_missing_flag, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (documentation_missing_flag IS NOT NULL AND documentation_missing_flag <> '') OR documentation_missing_flag IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (documentation_missing_flag IS NOT NULL AND documentation_missing_flag <> '') AND NOT regexp_full_match(documentation_missing_flag, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (documentation_missing_flag IS NOT NULL AND documentation_missing_flag <> '') AND NOT regexp_full_match(documentation_missing_flag, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'sla_target_days', CASE WHEN COUNT(*) FILTER (WHERE (sla_target_days IS NOT NULL AND sla_target_days <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (sla_target_days IS NOT NULL AND sla_target_days <> '') AND NOT regexp_full_match(sla_target_days, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (sla_target_days IS NOT NULL AND sla_target_days <> '') OR sla_target_days IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (sla_target_days IS NOT NULL AND sla_target_days <> '') AND NOT regexp_full_match(sla_target_days, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (sla_target_days IS NOT NULL AND sla_target_days <> '') AND NOT regexp_full_match(sla_target_days, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'settlement_days' AS column_name, 'double' AS inferred_type
UNION ALL
SELECT 'sla_met_flag', CASE WHEN COUNT(*) FILTER (WHERE (sla_met_flag IS NOT NULL AND sla_met_flag <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (sla_met_flag IS NOT NULL AND sla_met_flag <> '') AND NOT regexp_full_match(sla_met_flag, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (sla_met_flag IS NOT NULL AND sla_met_flag <> '') OR sla_met_flag IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (sla_met_flag IS NOT NULL AND sla_met_flag <> '') AND NOT regexp_full_match(sla_met_flag, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (sla_met_flag IS NOT NULL AND sla_met_flag <> '') AND NOT regexp_full_match(sla_met_flag, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'reporting_delay_days', CASE WHEN COUNT(*) FILTER (WHERE (reporting_delay_days IS NOT NULL AND reporting_delay_days <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (reporting_delay_days IS NOT NULL AND reporting_delay_days <> '') AND NOT regexp_full_match(reporting_delay_days, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (reporting_delay_days IS NOT NULL AND reporting_delay_days <> '') OR reporting_delay_days IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (reporting_delay_days IS NOT NULL AND reporting_delay_days <> '') AND NOT regexp_full_match(reporting_delay_days, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (reporting_delay_days IS NOT NULL AND reporting_delay_days <> '') AND NOT regexp_full_match(reporting_delay_days, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'prior_claims_count', CASE WHEN COUNT(*) FILTER (WHERE (prior_claims_count IS NOT NULL AND prior_claims_count <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (prior_claims_count IS NOT NULL AND prior_claims_count <> '') AND NOT regexp_full_match(prior_claims_count, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (prior_claims_count IS NOT NULL AND prior_claims_count <> '') OR prior_claims_count IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (prior_claims_count IS NOT NULL AND prior_claims_count <> '') AND NOT regexp_full_match(prior_claims_count, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (prior_claims_count IS NOT NULL AND prior_claims_count <> '') AND NOT regexp_full_match(prior_claims_count, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'policy_tenure_months', CASE WHEN COUNT(*) FILTER (WHERE (policy_tenure_months IS NOT NULL AND policy_tenure_months <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (policy_tenure_months IS NOT NULL AND policy_tenure_months <> '') AND NOT regexp_full_match(policy_tenure_months, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (policy_tenure_months IS NOT NULL AND policy_tenure_months <> '') OR policy_tenure_months IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (policy_tenure_months IS NOT NULL AND policy_tenure_months <> '') AND NOT regexp_full_match(policy_tenure_months, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (policy_tenure_months IS NOT NULL AND policy_tenure_months <> '') AND NOT regexp_full_match(policy_tenure_months, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'claim_complexity', CASE WHEN COUNT(*) FILTER (WHERE (claim_complexity IS NOT NULL AND claim_complexity <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (claim_complexity IS NOT NULL AND claim_complexity <> '') AND NOT regexp_full_match(claim_complexity, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (claim_complexity IS NOT NULL AND claim_complexity <> '') OR claim_complexity IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (claim_complexity IS NOT NULL AND claim_complexity <> '') AND NOT regexp_full_match(claim_complexity, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (claim_complexity IS NOT NULL AND claim_complexity <> '') AND NOT regexp_full_match(claim_complexity, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'severity_band', CASE WHEN COUNT(*) FILTER (WHERE (severity_band IS NOT NULL AND severity_band <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (severity_band IS NOT NULL AND severity_band <> '') AND NOT regexp_full_match(severity_band, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (severity_band IS NOT NULL AND severity_band <> '') OR severity_band IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (severity_band IS NOT NULL AND severity_band <> '') AND NOT regexp_full_match(severity_band, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (severity_band IS NOT NULL AND severity_band <> '') AND NOT regexp_full_match(severity_band, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'risk_band', CASE WHEN COUNT(*) FILTER (WHERE (risk_band IS NOT NULL AND risk_band <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (risk_band IS NOT NULL AND risk_band <> '') AND NOT regexp_full_match(risk_band, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (risk_band IS NOT NULL AND risk_band <> '') OR risk_band IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (risk_band IS NOT NULL AND risk_band <> '') AND NOT regexp_full_match(risk_band, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (risk_band IS NOT NULL AND risk_band <> '') AND NOT regexp_full_match(risk_band, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'open_claim_age_days', CASE WHEN COUNT(*) FILTER (WHERE (open_claim_age_days IS NOT NULL AND open_claim_age_days <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (open_claim_age_days IS NOT NULL AND open_claim_age_days <> '') AND NOT regexp_full_match(open_claim_age_days, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (open_claim_age_days IS NOT NULL AND open_claim_age_days <> '') OR open_claim_age_days IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (open_claim_age_days IS NOT NULL AND open_claim_age_days <> '') AND NOT regexp_full_match(open_claim_age_days, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (open_claim_age_days IS NOT NULL AND open_claim_age_days <> '') AND NOT regexp_full_match(open_claim_age_days, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
UNION ALL
SELECT 'ingestion_batch', CASE WHEN COUNT(*) FILTER (WHERE (ingestion_batch IS NOT NULL AND ingestion_batch <> '')) = 0 THEN 'string'
  WHEN COUNT(*) FILTER (WHERE (ingestion_batch IS NOT NULL AND ingestion_batch <> '') AND NOT regexp_full_match(ingestion_batch, '[-+]?[0-9]+')) = 0 AND COUNT(*) FILTER (WHERE NOT (ingestion_batch IS NOT NULL AND ingestion_batch <> '') OR ingestion_batch IS NULL) = 0 THEN 'int64'
  WHEN COUNT(*) FILTER (WHERE (ingestion_batch IS NOT NULL AND ingestion_batch <> '') AND NOT regexp_full_match(ingestion_batch, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?')) = 0 THEN 'double'
  WHEN COUNT(*) FILTER (WHERE (ingestion_batch IS NOT NULL AND ingestion_batch <> '') AND NOT regexp_full_match(ingestion_batch, '(?i)(true|false)')) = 0 THEN 'boolean'
  ELSE 'string' END FROM claims_raw
