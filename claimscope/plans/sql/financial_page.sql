-- Financial page: cost, severity, policy, large-loss and year-on-year KPIs with breakdowns.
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
g0 AS (SELECT CAST(NULL AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred, CAST(SUM(paid_amount) AS DOUBLE) AS total_paid, CAST(SUM(reserve_amount) AS DOUBLE) AS outstanding_reserve, AVG(CAST(claim_amount AS DOUBLE)) AS average_severity, CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT policy_id), 0) AS claims_per_policy, CAST(COUNT(*) FILTER (WHERE claim_amount >= 250000) AS DOUBLE) AS large_loss_count, CAST(COALESCE(SUM(total_incurred) FILTER (WHERE claim_amount >= 250000), 0) AS DOUBLE) AS large_loss_exposure, (CAST(SUM(total_incurred) AS DOUBLE) - CAST(SUM(total_incurred) FILTER (WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-31') AS DOUBLE)) / NULLIF(CAST(SUM(total_incurred) FILTER (WHERE loss_date BETWEEN DATE '2024-01-01' AND DATE '2025-08-31') AS DOUBLE), 0) AS incurred_yoy FROM c),
g1 AS (SELECT CAST(claim_type AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred, CAST(SUM(reserve_amount) AS DOUBLE) AS outstanding_reserve FROM c GROUP BY claim_type),
g2 AS (SELECT CAST(loss_month AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred FROM c GROUP BY loss_month),
g3 AS (SELECT CAST(product AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred FROM c GROUP BY product),
g4 AS (SELECT CAST(severity_band AS VARCHAR) AS member, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred FROM c GROUP BY severity_band),
g5 AS (SELECT CAST(region AS VARCHAR) AS member, CAST(SUM(reserve_amount) AS DOUBLE) AS outstanding_reserve FROM c GROUP BY region)
SELECT 'kpi' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'total_paid' AS measure, CAST(total_paid AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'outstanding_reserve' AS measure, CAST(outstanding_reserve AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'average_severity' AS measure, CAST(average_severity AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'claims_per_policy' AS measure, CAST(claims_per_policy AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'large_loss_count' AS measure, CAST(large_loss_count AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'large_loss_exposure' AS measure, CAST(large_loss_exposure AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'incurred_yoy' AS measure, CAST(incurred_yoy AS DOUBLE) AS value FROM g0
UNION ALL SELECT 'claim_type' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g1 UNION ALL SELECT 'claim_type' AS breakdown, member, 'outstanding_reserve' AS measure, CAST(outstanding_reserve AS DOUBLE) AS value FROM g1
UNION ALL SELECT 'month' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g2
UNION ALL SELECT 'product' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g3
UNION ALL SELECT 'severity_band' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g4
UNION ALL SELECT 'region' AS breakdown, member, 'outstanding_reserve' AS measure, CAST(outstanding_reserve AS DOUBLE) AS value FROM g5
