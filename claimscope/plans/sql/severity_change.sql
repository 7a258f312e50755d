-- Mean claimed amount per region, January-August 2026 against January-August 2025.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
r AS (
  SELECT d.region,
         AVG(CASE WHEN loss_date BETWEEN DATE '2026-01-01' AND DATE '2026-08-31' THEN CAST(claim_amount AS DOUBLE) END) AS current_severity,
         AVG(CASE WHEN loss_date BETWEEN DATE '2025-01-01' AND DATE '2025-08-31' THEN CAST(claim_amount AS DOUBLE) END) AS prior_severity
  FROM f LEFT JOIN dim_region d ON f.region_key = d.region_key
  GROUP BY d.region),
c AS (SELECT *, current_severity / NULLIF(prior_severity, 0) - 1 AS change FROM r
      WHERE current_severity IS NOT NULL AND prior_severity IS NOT NULL)
SELECT region, current_severity, prior_severity, change,
       ROW_NUMBER() OVER (ORDER BY change DESC NULLS LAST, region ASC NULLS LAST) = 1 AS is_leader
FROM c
