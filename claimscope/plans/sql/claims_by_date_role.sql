-- Calendar attributes of each claim by its report date.
WITH f AS (SELECT DISTINCT claim_id, report_date FROM fact_claims)
SELECT claim_id, report_date AS role_date,
       CASE WHEN report_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-31' THEN CAST(year(report_date) AS INTEGER) END AS year,
       CASE WHEN report_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-31' THEN 'Q' || CAST(quarter(report_date) AS VARCHAR) END AS quarter,
       CASE WHEN report_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-31' THEN strftime(report_date, '%Y-%m') END AS year_month,
       CASE WHEN report_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-31' THEN CAST(weekofyear(report_date) AS INTEGER) END AS week,
       CASE WHEN report_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-31' THEN dayname(report_date) END AS day_name
FROM f
