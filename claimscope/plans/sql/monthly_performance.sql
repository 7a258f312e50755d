-- Claims, cost, severity, settlement time and SLA per loss month with row-based lag and rolling sums.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
m AS (
  SELECT CAST(year(loss_date) AS INTEGER) AS loss_year,
         CAST(month(loss_date) AS INTEGER) AS loss_month,
         COUNT(*) AS claims,
         CAST(SUM(total_incurred) AS DECIMAL(28,2)) AS total_incurred,
         AVG(CAST(claim_amount AS DOUBLE)) AS average_severity,
         AVG(CAST(settlement_days AS DOUBLE)) AS average_settlement_days,
         AVG(CAST(sla_met_flag AS DOUBLE)) AS sla_compliance
  FROM f GROUP BY 1, 2)
SELECT loss_year, loss_month, claims, total_incurred, average_severity, average_settlement_days,
       sla_compliance,
       LAG(claims, 12) OVER w AS claims_prior_year,
       LAG(total_incurred, 12) OVER w AS incurred_prior_year,
       CAST(SUM(claims) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_12m_claims,
       CAST(SUM(total_incurred) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS rolling_12m_incurred
FROM m WINDOW w AS (ORDER BY loss_year, loss_month)
