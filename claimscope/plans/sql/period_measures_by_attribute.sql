-- To-date, prior-year and rolling measures per month for every product, region and risk band.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
l AS (
  SELECT 'product' AS attribute, product AS member, f.* FROM f LEFT JOIN dim_product USING (product_key)
  UNION ALL SELECT 'region', region, f.* FROM f LEFT JOIN dim_region USING (region_key)
  UNION ALL SELECT 'risk_band', risk_band, f.* FROM f LEFT JOIN dim_risk USING (risk_key)),
months AS (SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(m)),
grid AS (SELECT * FROM (SELECT DISTINCT attribute, member FROM l) CROSS JOIN months),
t AS (
  SELECT g.attribute, g.member, g.m,
    COUNT(*) FILTER (d = m) AS claims, COUNT(*) FILTER (d >= date_trunc('quarter', m) AND d <= m) AS claims_qtd,
    COUNT(*) FILTER (d >= date_trunc('year', m) AND d <= m) AS claims_ytd,
    CASE WHEN m >= DATE '2025-01-01' THEN COUNT(*) FILTER (d = m - INTERVAL 1 YEAR) END AS claims_py,
    COALESCE(SUM(total_incurred) FILTER (d = m), 0) AS incurred,
    COALESCE(SUM(total_incurred) FILTER (d >= date_trunc('year', m) AND d <= m), 0) AS incurred_ytd,
    CASE WHEN m >= DATE '2025-01-01' THEN COALESCE(SUM(total_incurred) FILTER (d = m - INTERVAL 1 YEAR), 0) END AS incurred_py,
    CAST(SUM(claim_amount) FILTER (d = m) AS DOUBLE) / COUNT(claim_amount) FILTER (d = m) AS severity,
    CAST(SUM(claim_amount) FILTER (d = m - INTERVAL 1 YEAR) AS DOUBLE) / COUNT(claim_amount) FILTER (d = m - INTERVAL 1 YEAR) AS severity_py,
    SUM(sla_met_flag) FILTER (d = m) / COUNT(*) FILTER (d = m) AS sla,
    SUM(sla_met_flag) FILTER (d = m - INTERVAL 1 YEAR) / COUNT(*) FILTER (d = m - INTERVAL 1 YEAR) AS sla_py,
    COUNT(*) FILTER (d > m - INTERVAL 1 YEAR AND d <= m) AS rolling_12m_claims,
    COALESCE(SUM(total_incurred) FILTER (d > m - INTERVAL 1 YEAR AND d <= m), 0) AS rolling_12m_incurred
  FROM grid g LEFT JOIN (SELECT *, date_trunc('month', loss_date) AS d FROM l WHERE loss_date >= DATE '2024-01-01') x
    ON x.attribute = g.attribute AND x.member IS NOT DISTINCT FROM g.member
  GROUP BY g.attribute, g.member, g.m)
SELECT attribute, member, strftime(m, '%Y-%m') AS year_month, claims, claims_qtd, claims_ytd, claims_py,
       (claims - claims_py) / NULLIF(claims_py, 0) AS claims_yoy, incurred, incurred_ytd, incurred_py,
       CAST(incurred - incurred_py AS DOUBLE) / NULLIF(CAST(incurred_py AS DOUBLE), 0) AS incurred_yoy,
       severity, severity_py, (severity - severity_py) / severity_py AS severity_yoy,
       sla, sla_py, 100 * (sla - sla_py) AS sla_variance_pts, rolling_12m_claims, rolling_12m_incurred
FROM t
