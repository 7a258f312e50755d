-- Root-cause page: the selected metric (total incurred) and comparison KPIs with six breakdowns.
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
g0 AS (SELECT CAST(NULL AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS selected_metric, AVG(CAST(claim_amount AS DOUBLE)) AS average_severity, AVG(CAST(settlement_days AS DOUBLE)) AS average_settlement_days, CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla_compliance, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred, CAST(SUM(fraud_referral_flag) AS DOUBLE) / COUNT(*) AS fraud_referral_rate, (AVG(CAST(claim_amount AS DOUBLE)) - AVG(CAST(claim_amount AS DOUBLE)) FILTER (WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-31')) / NULLIF(AVG(CAST(claim_amount AS DOUBLE)) FILTER (WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-31'), 0) AS severity_yoy, (CAST(SUM(total_incurred) AS DOUBLE) - CAST(SUM(total_incurred) FILTER (WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-31') AS DOUBLE)) / NULLIF(CAST(SUM(total_incurred) FILTER (WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-31') AS DOUBLE), 0) AS incurred_yoy FROM c),
g1 AS (SELECT CAST(product AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS selected_metric FROM c GROUP BY product),
g2 AS (SELECT CAST(product || ' / ' || claim_type AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS selected_metric FROM c GROUP BY product || ' / ' || claim_type),
g3 AS (SELECT CAST(region AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS selected_metric FROM c GROUP BY region),
g4 AS (SELECT CAST(severity_band AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS selected_metric FROM c GROUP BY severity_band),
g5 AS (SELECT CAST(channel AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS selected_metric FROM c GROUP BY channel),
g6 AS (SELECT CAST(loss_month AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS selected_metric FROM c GROUP BY loss_month)
SELECT 'kpi' AS breakdown, member, 'selected_metric' AS measure, CAST(selected_metric AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'average_severity' AS measure, CAST(average_severity AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'average_settlement_days' AS measure, CAST(average_settlement_days AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'sla_compliance' AS measure, CAST(sla_compliance AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'fraud_referral_rate' AS measure, CAST(fraud_referral_rate AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'severity_yoy' AS measure, CAST(severity_yoy AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'incurred_yoy' AS measure, CAST(incurred_yoy AS DOUBLE) AS value FROM g0
UNION ALL SELECT 'product' AS breakdown, member, 'selected_metric' AS measure, CAST(selected_metric AS DOUBLE) AS value FROM g1
UNION ALL SELECT 'product_claim_type' AS breakdown, member, 'selected_metric' AS measure, CAST(selected_metric AS DOUBLE) AS value FROM g2
UNION ALL SELECT 'region' AS breakdown, member, 'selected_metric' AS measure, CAST(selected_metric AS DOUBLE) AS value FROM g3
UNION ALL SELECT 'severity_band' AS breakdown, member, 'selected_metric' AS measure, CAST(selected_metric AS DOUBLE) AS value FROM g4
UNION ALL SELECT 'channel' AS breakdown, member, 'selected_metric' AS measure, CAST(selected_metric AS DOUBLE) AS value FROM g5
UNION ALL SELECT 'month' AS breakdown, member, 'selected_metric' AS measure, CAST(selected_metric AS DOUBLE) AS value FROM g6
