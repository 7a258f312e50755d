-- Executive page: eight KPIs and breakdowns by month, product, region and status.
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
g0 AS (SELECT CAST(NULL AS VARCHAR) AS member, CAST(COUNT(*) AS DOUBLE) AS total_claims, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred, CAST(SUM(paid_amount) AS DOUBLE) AS total_paid, CAST(SUM(reserve_amount) AS DOUBLE) AS outstanding_reserve, AVG(CAST(claim_amount AS DOUBLE)) AS average_severity, AVG(CAST(settlement_days AS DOUBLE)) AS average_settlement_days, CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla_compliance, CAST(COUNT(*) FILTER (WHERE risk_key >= 3) AS DOUBLE) AS high_risk_claims FROM c),
g1 AS (SELECT CAST(loss_month AS VARCHAR) AS member, CAST(COUNT(*) AS DOUBLE) AS total_claims, CAST(SUM(total_incurred) AS DOUBLE) AS total_incurred, AVG(CAST(claim_amount AS DOUBLE)) AS average_severity FROM c GROUP BY loss_month),
g2 AS (SELECT CAST(product AS VARCHAR) AS member, CAST(COUNT(*) AS DOUBLE) AS total_claims FROM c GROUP BY product),
g3 AS (SELECT CAST(region AS VARCHAR) AS member, CAST(COUNT(*) AS DOUBLE) AS total_claims FROM c GROUP BY region),
g4 AS (SELECT CAST(claim_status AS VARCHAR) AS member, CAST(COUNT(*) AS DOUBLE) AS total_claims FROM c GROUP BY claim_status)
SELECT 'kpi' AS breakdown, member, 'total_claims' AS measure, CAST(total_claims AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'total_paid' AS measure, CAST(total_paid AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'outstanding_reserve' AS measure, CAST(outstanding_reserve AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'average_severity' AS measure, CAST(average_severity AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'average_settlement_days' AS measure, CAST(average_settlement_days AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'sla_compliance' AS measure, CAST(sla_compliance AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'high_risk_claims' AS measure, CAST(high_risk_claims AS DOUBLE) AS value FROM g0
UNION ALL SELECT 'month' AS breakdown, member, 'total_claims' AS measure, CAST(total_claims AS DOUBLE) AS value FROM g1 UNION ALL SELECT 'month' AS breakdown, member, 'total_incurred' AS measure, CAST(total_incurred AS DOUBLE) AS value FROM g1 UNION ALL SELECT 'month' AS breakdown, member, 'average_severity' AS measure, CAST(average_severity AS DOUBLE) AS value FROM g1
UNION ALL SELECT 'product' AS breakdown, member, 'total_claims' AS measure, CAST(total_claims AS DOUBLE) AS value FROM g2
UNION ALL SELECT 'region' AS breakdown, member, 'total_claims' AS measure, CAST(total_claims AS DOUBLE) AS value FROM g3
UNION ALL SELECT 'claim_status' AS breakdown, member, 'total_claims' AS measure, CAST(total_claims AS DOUBLE) AS value FROM g4
