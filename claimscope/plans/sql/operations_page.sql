-- Operations page: cycle-time, SLA and backlog KPIs with their breakdowns.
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
g0 AS (SELECT CAST(NULL AS VARCHAR) AS member, AVG(CAST(settlement_days AS DOUBLE)) AS average_settlement_days, quantile_cont(CAST(settlement_days AS DOUBLE), 0.5) AS median_settlement_days, quantile_cont(CAST(settlement_days AS DOUBLE), 0.9) AS p90_settlement_days, CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla_compliance, CAST(COUNT(*) FILTER (WHERE open_status_flag = 1 AND open_claim_age_days >= 30) AS DOUBLE) AS open_30_plus, CAST(COUNT(*) FILTER (WHERE status_key = 3) AS DOUBLE) AS awaiting_documents, CAST(COUNT(*) FILTER (WHERE status_key = 4) AS DOUBLE) AS awaiting_supplier, CAST(COUNT(*) FILTER (WHERE open_status_flag = 1 AND open_claim_age_days >= 60) AS DOUBLE) AS open_60_plus FROM c),
g1 AS (SELECT CAST(stage_group AS VARCHAR) AS member, AVG(CAST(open_claim_age_days AS DOUBLE)) FILTER (WHERE open_status_flag = 1) AS average_open_age, CAST(COUNT(*) AS DOUBLE) AS total_claims FROM c GROUP BY stage_group),
g2 AS (SELECT CAST(loss_month AS VARCHAR) AS member, CAST(COUNT(*) FILTER (WHERE open_status_flag = 1 AND open_claim_age_days >= 30) AS DOUBLE) AS open_30_plus, CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla_compliance FROM c GROUP BY loss_month),
g3 AS (SELECT CAST(claim_complexity AS VARCHAR) AS member, AVG(CAST(settlement_days AS DOUBLE)) AS average_settlement_days FROM c GROUP BY claim_complexity),
g4 AS (SELECT CAST(claim_status AS VARCHAR) AS member, CAST(COUNT(*) FILTER (WHERE open_status_flag = 1) AS DOUBLE) AS open_claims FROM c GROUP BY claim_status)
SELECT 'kpi' AS breakdown, member, 'average_settlement_days' AS measure, CAST(average_settlement_days AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'median_settlement_days' AS measure, CAST(median_settlement_days AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'p90_settlement_days' AS measure, CAST(p90_settlement_days AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'sla_compliance' AS measure, CAST(sla_compliance AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'open_30_plus' AS measure, CAST(open_30_plus AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'awaiting_documents' AS measure, CAST(awaiting_documents AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'awaiting_supplier' AS measure, CAST(awaiting_supplier AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'open_60_plus' AS measure, CAST(open_60_plus AS DOUBLE) AS value FROM g0
UNION ALL SELECT 'stage_group' AS breakdown, member, 'average_open_age' AS measure, CAST(average_open_age AS DOUBLE) AS value FROM g1 UNION ALL SELECT 'stage_group' AS breakdown, member, 'total_claims' AS measure, CAST(total_claims AS DOUBLE) AS value FROM g1
UNION ALL SELECT 'month' AS breakdown, member, 'open_30_plus' AS measure, CAST(open_30_plus AS DOUBLE) AS value FROM g2 UNION ALL SELECT 'month' AS breakdown, member, 'sla_compliance' AS measure, CAST(sla_compliance AS DOUBLE) AS value FROM g2
UNION ALL SELECT 'complexity' AS breakdown, member, 'average_settlement_days' AS measure, CAST(average_settlement_days AS DOUBLE) AS value FROM g3
UNION ALL SELECT 'claim_status' AS breakdown, member, 'open_claims' AS measure, CAST(open_claims AS DOUBLE) AS value FROM g4
