-- Share of High and Critical risk claims per region, with the highest region.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
g AS (
  SELECT d.region, COUNT(*) AS claims, COUNT(*) FILTER (WHERE f.risk_key IN (3, 4)) AS high_risk_claims
  FROM f LEFT JOIN dim_region d ON f.region_key = d.region_key GROUP BY d.region)
SELECT region, claims, high_risk_claims, CAST(high_risk_claims AS DOUBLE) / NULLIF(claims, 0) AS high_risk_rate,
       ROW_NUMBER() OVER (ORDER BY CAST(high_risk_claims AS DOUBLE) / NULLIF(claims, 0) DESC NULLS LAST, region ASC NULLS LAST) = 1 AS is_highest
FROM g
