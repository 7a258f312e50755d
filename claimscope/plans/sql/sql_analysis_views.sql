-- Row counts of the star's tables and of the three analysis views.
WITH f AS (SELECT DISTINCT * FROM fact_claims)
SELECT 'dim_product' AS relation, 'table' AS kind, COUNT(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_region', 'table', COUNT(*) FROM dim_region
UNION ALL SELECT 'dim_claim_type', 'table', COUNT(*) FROM dim_claim_type
UNION ALL SELECT 'dim_handler', 'table', COUNT(*) FROM dim_handler
UNION ALL SELECT 'dim_channel', 'table', COUNT(*) FROM dim_channel
UNION ALL SELECT 'dim_supplier', 'table', COUNT(*) FROM dim_supplier
UNION ALL SELECT 'dim_status', 'table', COUNT(*) FROM dim_status
UNION ALL SELECT 'dim_severity', 'table', COUNT(*) FROM dim_severity
UNION ALL SELECT 'dim_risk', 'table', COUNT(*) FROM dim_risk
UNION ALL SELECT 'dim_date', 'table', date_diff('day', DATE '2024-01-01', DATE '2026-08-31') + 1
UNION ALL SELECT 'fact_claims', 'table', COUNT(*) FROM f
UNION ALL SELECT 'vw_monthly_claims_performance', 'view', COUNT(*) FROM (SELECT DISTINCT year(loss_date), month(loss_date) FROM f)
UNION ALL SELECT 'vw_handler_balanced_scorecard', 'view', COUNT(*) FROM (
  SELECT DISTINCT h.handler_key, h.handler, h.team
  FROM f JOIN dim_handler h ON f.handler_key = h.handler_key JOIN dim_status s ON f.status_key = s.status_key)
UNION ALL SELECT 'vw_investigation_priority', 'view', 4 * COUNT(*) FROM f
