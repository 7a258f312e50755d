-- Claims, incurred and share of portfolio incurred per claim type, with the leading type.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
t AS (
  SELECT d.claim_type, COUNT(*) AS claims, CAST(SUM(f.total_incurred) AS DECIMAL(28,2)) AS total_incurred
  FROM f LEFT JOIN dim_claim_type d ON f.claim_type_key = d.claim_type_key
  GROUP BY d.claim_type)
SELECT claim_type, claims, total_incurred,
       CAST(total_incurred AS DOUBLE) / NULLIF(CAST(SUM(total_incurred) OVER () AS DOUBLE), 0) AS exposure_share,
       ROW_NUMBER() OVER (ORDER BY total_incurred DESC NULLS LAST, claim_type ASC NULLS LAST) = 1 AS is_leader
FROM t
