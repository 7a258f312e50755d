-- Open claims and their reserve per stage group and age band, empty bands included.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
bands(age_band, low, high) AS (VALUES ('0-29', 0, 29), ('30-59', 30, 59), ('60-89', 60, 89), ('90+', 90, 1000000)),
groups AS (SELECT DISTINCT stage_group FROM dim_status WHERE open_status_flag = 1),
aged AS (
  SELECT s.stage_group, f.reserve_amount, greatest(COALESCE(date_diff('day', f.report_date, DATE '2026-08-31'), 0), 0) AS age
  FROM f JOIN dim_status s USING (status_key) WHERE s.open_status_flag = 1)
SELECT g.stage_group, b.age_band, COUNT(a.age) AS open_claims,
       CAST(COALESCE(SUM(a.reserve_amount), 0) AS DECIMAL(28,2)) AS outstanding_reserve
FROM groups g CROSS JOIN bands b LEFT JOIN aged a ON a.stage_group = g.stage_group AND a.age BETWEEN b.low AND b.high
GROUP BY ALL
