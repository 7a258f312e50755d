-- Share of open claims and open reserve in claims open thirty days or more.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
o AS (SELECT f.*, s.open_status_flag = 1 AS is_open FROM f LEFT JOIN dim_status s ON f.status_key = s.status_key),
a AS (
  SELECT COUNT(*) FILTER (WHERE is_open) AS open_claims,
         COUNT(*) FILTER (WHERE is_open AND open_claim_age_days >= 30) AS aged_claims,
         CAST(COALESCE(SUM(reserve_amount) FILTER (WHERE is_open), 0) AS DECIMAL(28,2)) AS open_reserve,
         CAST(COALESCE(SUM(reserve_amount) FILTER (WHERE is_open AND open_claim_age_days >= 30), 0) AS DECIMAL(28,2)) AS aged_reserve
  FROM o)
SELECT open_claims, aged_claims, CAST(aged_claims AS DOUBLE) / NULLIF(open_claims, 0) AS aged_claim_share,
       open_reserve, aged_reserve, CAST(aged_reserve AS DOUBLE) / NULLIF(CAST(open_reserve AS DOUBLE), 0) AS aged_reserve_share
FROM a
