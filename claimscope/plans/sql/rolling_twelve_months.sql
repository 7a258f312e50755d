-- Claims and incurred over each loss month and the eleven calendar months before it.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
months AS (SELECT CAST(m AS DATE) AS month_start FROM generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(m))
SELECT strftime(months.month_start, '%Y-%m') AS year_month,
       CAST(COUNT(f.claim_id) AS BIGINT) AS rolling_12m_claims,
       CAST(COALESCE(SUM(f.total_incurred), 0) AS DECIMAL(28,2)) AS rolling_12m_incurred
FROM months LEFT JOIN f ON f.loss_date >= months.month_start - INTERVAL 11 MONTH
                       AND f.loss_date < months.month_start + INTERVAL 1 MONTH
                       AND f.loss_date >= DATE '2024-01-01'
GROUP BY months.month_start
