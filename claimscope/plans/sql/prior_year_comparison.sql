-- Each loss month against the same calendar month a year earlier.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
months AS (SELECT CAST(m AS DATE) AS month_start FROM generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(m)),
g AS (SELECT date_trunc('month', loss_date) AS month_start, COUNT(*) AS claims, SUM(total_incurred) AS incurred,
             AVG(CAST(claim_amount AS DOUBLE)) AS severity, SUM(sla_met_flag) AS sla_sum
      FROM f GROUP BY 1),
m AS (SELECT months.month_start, strftime(months.month_start, '%Y-%m') AS year_month,
             COALESCE(g.claims, 0) AS claims, CAST(COALESCE(g.incurred, 0) AS DECIMAL(28,2)) AS incurred, g.severity,
             CAST(g.sla_sum AS DOUBLE) / NULLIF(COALESCE(g.claims, 0), 0) AS sla
      FROM months LEFT JOIN g ON months.month_start = g.month_start)
SELECT m.year_month, CAST(m.claims AS BIGINT) AS claims, CAST(p.claims AS BIGINT) AS claims_py,
       CAST(m.claims - p.claims AS DOUBLE) / NULLIF(p.claims, 0) AS claims_yoy,
       m.incurred, p.incurred AS incurred_py,
       CAST(m.incurred - p.incurred AS DOUBLE) / NULLIF(CAST(p.incurred AS DOUBLE), 0) AS incurred_yoy,
       m.severity, p.severity AS severity_py, (m.severity - p.severity) / NULLIF(p.severity, 0) AS severity_yoy,
       m.sla, p.sla AS sla_py, 100.0 * (m.sla - p.sla) AS sla_variance_pts
FROM m LEFT JOIN m p ON p.month_start = m.month_start - INTERVAL 12 MONTH
