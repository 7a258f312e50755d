-- Month-, quarter- and year-to-date claims and incurred per calendar day by loss date.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-01-01', DATE '2026-08-31', INTERVAL 1 DAY) t(d)),
daily AS (SELECT loss_date AS date, COUNT(*) AS n, SUM(total_incurred) AS inc FROM f GROUP BY loss_date),
dense AS (SELECT days.date, COALESCE(daily.n, 0) AS n, COALESCE(daily.inc, 0) AS inc FROM days LEFT JOIN daily ON days.date = daily.date)
SELECT date,
       CAST(SUM(n) OVER (PARTITION BY date_trunc('month', date) ORDER BY date) AS BIGINT) AS claims_mtd,
       CAST(SUM(n) OVER (PARTITION BY date_trunc('quarter', date) ORDER BY date) AS BIGINT) AS claims_qtd,
       CAST(SUM(n) OVER (PARTITION BY date_trunc('year', date) ORDER BY date) AS BIGINT) AS claims_ytd,
       CAST(SUM(inc) OVER (PARTITION BY date_trunc('month', date) ORDER BY date) AS DECIMAL(28,2)) AS incurred_mtd,
       CAST(SUM(inc) OVER (PARTITION BY date_trunc('year', date) ORDER BY date) AS DECIMAL(28,2)) AS incurred_ytd
FROM dense
