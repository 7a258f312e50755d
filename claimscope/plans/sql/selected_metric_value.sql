-- The five selectable analysis metrics per product.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
g AS (
  SELECT p.product, COUNT(*) AS n, CAST(SUM(f.total_incurred) AS DOUBLE) AS incurred,
         AVG(CAST(f.claim_amount AS DOUBLE)) AS severity, AVG(CAST(f.settlement_days AS DOUBLE)) AS settle,
         CAST(SUM(f.sla_met_flag) AS DOUBLE) / COUNT(*) AS sla, CAST(SUM(f.fraud_referral_flag) AS DOUBLE) / COUNT(*) AS ref
  FROM f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.product)
SELECT 'Total Incurred' AS metric, 0 AS metric_order, product, incurred AS value FROM g
UNION ALL SELECT 'Average Severity', 1, product, severity FROM g
UNION ALL SELECT 'Settlement Days', 2, product, settle FROM g
UNION ALL SELECT 'SLA Compliance', 3, product, sla FROM g
UNION ALL SELECT 'Fraud Referral Rate', 4, product, ref FROM g
