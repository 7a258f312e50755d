-- Settlement days for settled and closed claims; open age at 2026-08-31.
WITH f AS (SELECT DISTINCT * FROM fact_claims)
SELECT f.claim_id,
       CAST(CASE WHEN f.status_key IN (7, 9) AND f.settlement_date IS NOT NULL
                 THEN date_diff('day', f.report_date, f.settlement_date) END AS INTEGER) AS settlement_days,
       CAST(CASE WHEN s.open_status_flag = 0 THEN 0
                 WHEN s.open_status_flag = 1 THEN GREATEST(date_diff('day', f.report_date, DATE '2026-08-31'), 0) END AS INTEGER) AS open_claim_age_days
FROM f LEFT JOIN dim_status s ON f.status_key = s.status_key
