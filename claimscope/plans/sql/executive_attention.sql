-- Severity, SLA and aged-backlog statements per loss month.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
months AS (SELECT CAST(m AS DATE) AS month_start FROM generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(m)),
g AS (SELECT date_trunc('month', loss_date) AS month_start, COUNT(*) AS claims,
             AVG(CAST(claim_amount AS DOUBLE)) AS severity, SUM(sla_met_flag) AS sla_sum
      FROM f GROUP BY 1),
m AS (SELECT months.month_start, COALESCE(g.claims, 0) AS claims, g.severity,
             CAST(g.sla_sum AS DOUBLE) / NULLIF(COALESCE(g.claims, 0), 0) AS sla
      FROM months LEFT JOIN g ON months.month_start = g.month_start),
y AS (SELECT m.month_start, (m.severity - p.severity) / NULLIF(p.severity, 0) AS d, 100.0 * (m.sla - p.sla) AS v
      FROM m LEFT JOIN m p ON p.month_start = m.month_start - INTERVAL 12 MONTH),
o AS (SELECT date_trunc('month', f.loss_date) AS month_start, COUNT(*) AS open_n,
             COUNT(*) FILTER (WHERE f.open_claim_age_days >= 30) AS aged
      FROM f JOIN dim_status s ON f.status_key = s.status_key WHERE s.open_status_flag = 1 GROUP BY 1)
SELECT strftime(y.month_start, '%Y-%m') AS year_month,
       CASE WHEN y.d IS NULL THEN 'Severity comparison unavailable'
            WHEN y.d >= 0 THEN '▲ Severity ' || printf('%.1f', round(abs(y.d) * 100, 1)) || '% YoY'
            ELSE '▼ Severity ' || printf('%.1f', round(abs(y.d) * 100, 1)) || '% YoY' END AS severity_text,
       CASE WHEN y.v IS NULL THEN 'SLA comparison unavailable'
            WHEN y.v >= 0 THEN '▲ SLA compliance +' || printf('%.1f', round(y.v, 1)) || ' pp'
            ELSE '▼ SLA compliance ' || printf('%.1f', round(y.v, 1)) || ' pp' END AS sla_text,
       '▲ 30+ day backlog: ' || format('{:,}', COALESCE(o.aged, 0)) || ' claims (' ||
       CASE WHEN COALESCE(o.open_n, 0) > 0 THEN printf('%.1f', round(CAST(o.aged AS DOUBLE) / o.open_n * 100, 1)) ELSE '' END || '%)' AS backlog_text
FROM y LEFT JOIN o ON y.month_start = o.month_start
