-- Open status with the lowest SLA compliance among statuses with at least 250 claims.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
g AS (
  SELECT s.claim_status, COUNT(*) AS claims, AVG(CAST(f.sla_met_flag AS DOUBLE)) AS sla_compliance
  FROM f JOIN dim_status s ON f.status_key = s.status_key
  WHERE s.open_status_flag = 1
  GROUP BY s.claim_status HAVING COUNT(*) >= 250)
SELECT claim_status, claims, sla_compliance,
       ROW_NUMBER() OVER (ORDER BY sla_compliance ASC NULLS LAST, claim_status ASC NULLS LAST) = 1 AS is_weakest
FROM g
