-- Handler page: workload, service and quality KPIs and per-handler indices against all handlers.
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
g0 AS (SELECT CAST(NULL AS VARCHAR) AS member, CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT handler_key), 0) AS claims_per_handler, CAST(COUNT(*) FILTER (WHERE open_status_flag = 1) AS DOUBLE) / NULLIF(COUNT(DISTINCT handler_key), 0) AS open_claims_per_handler, AVG(CAST(claim_amount AS DOUBLE)) AS average_severity, AVG(CAST(settlement_days AS DOUBLE)) AS average_settlement_days, CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla_compliance, CAST(SUM(reopened_flag) AS DOUBLE) / COUNT(*) AS reopen_rate, CAST(SUM(complaint_flag) AS DOUBLE) / COUNT(*) AS complaint_rate FROM c),
g1 AS (SELECT CAST(handler AS VARCHAR) AS member, CAST(COUNT(*) FILTER (WHERE open_status_flag = 1) AS DOUBLE) AS open_claims, CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla_compliance FROM c GROUP BY handler),
b AS (SELECT CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT handler_key), 0) AS load, CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla,
             1 - CAST(SUM(reopened_flag) AS DOUBLE) / COUNT(*) - CAST(SUM(complaint_flag) AS DOUBLE) / COUNT(*) AS quality,
             AVG(CAST(claim_amount AS DOUBLE)) AS severity FROM c),
hm AS (SELECT handler AS member, CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT handler_key), 0) AS load,
              CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla,
              1 - CAST(SUM(reopened_flag) AS DOUBLE) / COUNT(*) - CAST(SUM(complaint_flag) AS DOUBLE) / COUNT(*) AS quality,
              AVG(CAST(claim_amount AS DOUBLE)) AS severity FROM c GROUP BY handler),
hi AS (SELECT hm.member, hm.load / NULLIF(b.load, 0) AS t, hm.sla / NULLIF(b.sla, 0) AS s, hm.quality / NULLIF(b.quality, 0) AS q,
              hm.severity / NULLIF(b.severity, 0) AS x FROM hm CROSS JOIN b),
bk AS (SELECT load / NULLIF(load, 0) AS t, sla / NULLIF(sla, 0) AS s, quality / NULLIF(quality, 0) AS q, severity / NULLIF(severity, 0) AS x FROM b)
SELECT 'kpi' AS breakdown, member, 'claims_per_handler' AS measure, CAST(claims_per_handler AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'open_claims_per_handler' AS measure, CAST(open_claims_per_handler AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'average_severity' AS measure, CAST(average_severity AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'average_settlement_days' AS measure, CAST(average_settlement_days AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'sla_compliance' AS measure, CAST(sla_compliance AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'reopen_rate' AS measure, CAST(reopen_rate AS DOUBLE) AS value FROM g0 UNION ALL SELECT 'kpi' AS breakdown, member, 'complaint_rate' AS measure, CAST(complaint_rate AS DOUBLE) AS value FROM g0
UNION ALL SELECT 'handler' AS breakdown, member, 'open_claims' AS measure, CAST(open_claims AS DOUBLE) AS value FROM g1 UNION ALL SELECT 'handler' AS breakdown, member, 'sla_compliance' AS measure, CAST(sla_compliance AS DOUBLE) AS value FROM g1
UNION ALL SELECT 'kpi', NULL, 'balanced_score', 0.25 * LEAST(COALESCE(t, 0), 1.5) + 0.35 * LEAST(COALESCE(s, 0), 1.5) + 0.25 * LEAST(COALESCE(q, 0), 1.5) + 0.15 * LEAST(COALESCE(x, 0), 1.5) FROM bk
UNION ALL SELECT 'handler', member, 'quality_index', q FROM hi
UNION ALL SELECT 'handler', member, 'complexity_index', x FROM hi
UNION ALL SELECT 'handler', member, 'balanced_score', 0.25 * LEAST(COALESCE(t, 0), 1.5) + 0.35 * LEAST(COALESCE(s, 0), 1.5) + 0.25 * LEAST(COALESCE(q, 0), 1.5) + 0.15 * LEAST(COALESCE(x, 0), 1.5) FROM hi
