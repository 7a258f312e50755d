-- Violations per declared fact constraint, zero counts included.
SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'pk:claim_id' AS constraint_name, CAST(COALESCE(SUM(n) FILTER (WHERE claim_id IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM (SELECT claim_id, COUNT(*) AS n FROM fact_claims GROUP BY claim_id)
UNION ALL
SELECT 'not_null:policy_id', COUNT(*) FILTER (WHERE policy_id IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:loss_date', COUNT(*) FILTER (WHERE loss_date IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:report_date', COUNT(*) FILTER (WHERE report_date IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:product_key', COUNT(*) FILTER (WHERE product_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:region_key', COUNT(*) FILTER (WHERE region_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:claim_type_key', COUNT(*) FILTER (WHERE claim_type_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:handler_key', COUNT(*) FILTER (WHERE handler_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:channel_key', COUNT(*) FILTER (WHERE channel_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:supplier_key', COUNT(*) FILTER (WHERE supplier_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:status_key', COUNT(*) FILTER (WHERE status_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:severity_key', COUNT(*) FILTER (WHERE severity_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:risk_key', COUNT(*) FILTER (WHERE risk_key IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:claim_amount', COUNT(*) FILTER (WHERE claim_amount IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:approved_amount', COUNT(*) FILTER (WHERE approved_amount IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:paid_amount', COUNT(*) FILTER (WHERE paid_amount IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:reserve_amount', COUNT(*) FILTER (WHERE reserve_amount IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:total_incurred', COUNT(*) FILTER (WHERE total_incurred IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:fraud_risk_score', COUNT(*) FILTER (WHERE fraud_risk_score IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:fraud_referral_flag', COUNT(*) FILTER (WHERE fraud_referral_flag IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:synthetic_fraud_target_flag', COUNT(*) FILTER (WHERE synthetic_fraud_target_flag IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:reopened_flag', COUNT(*) FILTER (WHERE reopened_flag IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:complaint_flag', COUNT(*) FILTER (WHERE complaint_flag IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:sla_target_days', COUNT(*) FILTER (WHERE sla_target_days IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:sla_met_flag', COUNT(*) FILTER (WHERE sla_met_flag IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:reporting_delay_days', COUNT(*) FILTER (WHERE reporting_delay_days IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:prior_claims_count', COUNT(*) FILTER (WHERE prior_claims_count IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:policy_tenure_months', COUNT(*) FILTER (WHERE policy_tenure_months IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:claim_complexity', COUNT(*) FILTER (WHERE claim_complexity IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:open_claim_age_days', COUNT(*) FILTER (WHERE open_claim_age_days IS NULL) FROM fact_claims
UNION ALL
SELECT 'not_null:ingestion_batch', COUNT(*) FILTER (WHERE ingestion_batch IS NULL) FROM fact_claims
UNION ALL
SELECT 'fk:product_key', COUNT(*) FILTER (WHERE f.product_key IS NOT NULL AND d.product_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT product_key FROM dim_product) d ON f.product_key = d.product_key
UNION ALL
SELECT 'fk:region_key', COUNT(*) FILTER (WHERE f.region_key IS NOT NULL AND d.region_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT region_key FROM dim_region) d ON f.region_key = d.region_key
UNION ALL
SELECT 'fk:claim_type_key', COUNT(*) FILTER (WHERE f.claim_type_key IS NOT NULL AND d.claim_type_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT claim_type_key FROM dim_claim_type) d ON f.claim_type_key = d.claim_type_key
UNION ALL
SELECT 'fk:handler_key', COUNT(*) FILTER (WHERE f.handler_key IS NOT NULL AND d.handler_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT handler_key FROM dim_handler) d ON f.handler_key = d.handler_key
UNION ALL
SELECT 'fk:channel_key', COUNT(*) FILTER (WHERE f.channel_key IS NOT NULL AND d.channel_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT channel_key FROM dim_channel) d ON f.channel_key = d.channel_key
UNION ALL
SELECT 'fk:supplier_key', COUNT(*) FILTER (WHERE f.supplier_key IS NOT NULL AND d.supplier_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT supplier_key FROM dim_supplier) d ON f.supplier_key = d.supplier_key
UNION ALL
SELECT 'fk:status_key', COUNT(*) FILTER (WHERE f.status_key IS NOT NULL AND d.status_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT status_key FROM dim_status) d ON f.status_key = d.status_key
UNION ALL
SELECT 'fk:severity_key', COUNT(*) FILTER (WHERE f.severity_key IS NOT NULL AND d.severity_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT severity_key FROM dim_severity) d ON f.severity_key = d.severity_key
UNION ALL
SELECT 'fk:risk_key', COUNT(*) FILTER (WHERE f.risk_key IS NOT NULL AND d.risk_key IS NULL) FROM fact_claims f LEFT JOIN (SELECT DISTINCT risk_key FROM dim_risk) d ON f.risk_key = d.risk_key
UNION ALL
SELECT 'check:claim_amount_positive', COUNT(*) FILTER (WHERE NOT COALESCE(claim_amount > 0, TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:score_range', COUNT(*) FILTER (WHERE NOT COALESCE(fraud_risk_score BETWEEN 0 AND 100, TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:flag_domain:fraud_referral_flag', COUNT(*) FILTER (WHERE NOT COALESCE(fraud_referral_flag IN (0, 1), TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:flag_domain:synthetic_fraud_target_flag', COUNT(*) FILTER (WHERE NOT COALESCE(synthetic_fraud_target_flag IN (0, 1), TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:flag_domain:reopened_flag', COUNT(*) FILTER (WHERE NOT COALESCE(reopened_flag IN (0, 1), TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:flag_domain:complaint_flag', COUNT(*) FILTER (WHERE NOT COALESCE(complaint_flag IN (0, 1), TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:flag_domain:sla_met_flag', COUNT(*) FILTER (WHERE NOT COALESCE(sla_met_flag IN (0, 1), TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:report_after_loss', COUNT(*) FILTER (WHERE NOT COALESCE(report_date >= loss_date, TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:settlement_after_report', COUNT(*) FILTER (WHERE NOT COALESCE(settlement_date IS NULL OR settlement_date >= report_date, TRUE)) FROM fact_claims
UNION ALL
SELECT 'check:incurred_identity', COUNT(*) FILTER (WHERE NOT COALESCE(total_incurred = paid_amount + reserve_amount, TRUE)) FROM fact_claims
)
