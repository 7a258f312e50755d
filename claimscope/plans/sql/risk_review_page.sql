-- Risk and review page: risk KPIs, the 10% stored-percentile queue and high-risk shares.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
c AS (
  SELECT f.*, p.product, r.region, t.claim_type, s.claim_status, s.stage_group, s.open_status_flag, v.severity_band,
         k.risk_band, ch.channel, h.handler, strftime(f.loss_date, '%Y-%m') AS loss_month
  FROM f LEFT JOIN dim_product p ON f.product_key = p.product_key
         LEFT JOIN dim_region r ON f.region_key = r.region_key
         LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         LEFT JOIN dim_status s ON f.status_key = s.status_key
         LEFT JOIN dim_severity v ON f.severity_key = v.severity_key
         LEFT JOIN dim_risk k ON f.risk_key = k.risk_key
         LEFT JOIN dim_channel ch ON f.channel_key = ch.channel_key
         LEFT JOIN dim_handler h ON f.handler_key = h.handler_key),
g0 AS (SELECT CAST(NULL AS VARCHAR) AS member, CAST(COUNT(*) FILTER (WHERE risk_key >= 3) AS DOUBLE) AS high_risk_claims, CAST(SUM(fraud_referral_flag) AS DOUBLE) / COUNT(*) AS fraud_referral_rate FROM c),
g1 AS (SELECT CAST(risk_band AS VARCHAR) AS member, CAST(COUNT(*) AS DOUBLE) AS total_claims FROM c GROUP BY risk_band),
g2 AS (SELECT CAST(claim_type AS VARCHAR) AS member, CAST(COUNT(*) FILTER (WHERE risk_key >= 3) AS DOUBLE) / COUNT(*) AS high_risk_pct FROM c GROUP BY claim_type),
g3 AS (SELECT CAST(region AS VARCHAR) AS member, CAST(COUNT(*) FILTER (WHERE risk_key >= 3) AS DOUBLE) / COUNT(*) AS high_risk_pct FROM c GROUP BY region),
g4 AS (SELECT CAST(severity_band AS VARCHAR) AS member, CAST(COUNT(*) FILTER (WHERE risk_key >= 3) AS DOUBLE) / COUNT(*) AS high_risk_pct FROM c GROUP BY severity_band),
g5 AS (SELECT CAST(reporting_delay_days AS VARCHAR) AS member, CAST(SUM(fraud_referral_flag) AS DOUBLE) / COUNT(*) AS fraud_referral_rate FROM c GROUP BY reporting_delay_days),
q AS (
  SELECT cap.capacity,
         COUNT(*) FILTER (WHERE CAST(c.risk_rank_percentile AS DECIMAL(12,6)) > CAST(100 - cap.capacity AS DECIMAL(12,6)) / 100) AS sel,
         SUM(c.synthetic_fraud_target_flag) FILTER (WHERE CAST(c.risk_rank_percentile AS DECIMAL(12,6)) > CAST(100 - cap.capacity AS DECIMAL(12,6)) / 100) AS cap,
         SUM(c.synthetic_fraud_target_flag) AS events, COUNT(*) AS n
  FROM (VALUES (5), (10), (15), (20)) cap(capacity) CROSS JOIN c GROUP BY cap.capacity),
qk AS (SELECT capacity, sel, cap, events, n, CAST(cap AS DOUBLE) / NULLIF(sel, 0) AS precision FROM q)
SELECT 'kpi' AS breakdown, member, 'high_risk_claims' AS measure, CAST(high_risk_claims AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'fraud_referral_rate' AS measure, CAST(fraud_referral_rate AS DOUBLE) AS value FROM g0
UNION ALL SELECT 'risk_band' AS breakdown, member, 'total_claims' AS measure, CAST(total_claims AS DOUBLE) AS value FROM g1
UNION ALL SELECT 'claim_type' AS breakdown, member, 'high_risk_pct' AS measure, CAST(high_risk_pct AS DOUBLE) AS value FROM g2
UNION ALL SELECT 'region' AS breakdown, member, 'high_risk_pct' AS measure, CAST(high_risk_pct AS DOUBLE) AS value FROM g3
UNION ALL SELECT 'severity_band' AS breakdown, member, 'high_risk_pct' AS measure, CAST(high_risk_pct AS DOUBLE) AS value FROM g4
UNION ALL SELECT 'reporting_delay' AS breakdown, member, 'fraud_referral_rate' AS measure, CAST(fraud_referral_rate AS DOUBLE) AS value FROM g5
UNION ALL SELECT 'kpi', NULL, 'capacity_pct', 0.1 FROM qk WHERE capacity = 10
UNION ALL SELECT 'kpi', NULL, 'claims_selected', CAST(sel AS DOUBLE) FROM qk WHERE capacity = 10
UNION ALL SELECT 'kpi', NULL, 'targets_captured', CAST(cap AS DOUBLE) FROM qk WHERE capacity = 10
UNION ALL SELECT 'kpi', NULL, 'review_precision', precision FROM qk WHERE capacity = 10
UNION ALL SELECT 'kpi', NULL, 'target_recall', CAST(cap AS DOUBLE) / NULLIF(events, 0) FROM qk WHERE capacity = 10
UNION ALL SELECT 'kpi', NULL, 'lift_vs_random', precision / NULLIF(CAST(events AS DOUBLE) / NULLIF(n, 0), 0) FROM qk WHERE capacity = 10
UNION ALL SELECT 'capacity', CAST(capacity AS VARCHAR), 'non_target_review_rate', 1.0 - precision FROM qk
