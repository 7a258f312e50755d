-- Claims restated as at 2026-06-30.
WITH f AS (SELECT DISTINCT * FROM fact_claims WHERE loss_date <= DATE '2026-06-30')
SELECT claim_id,
       CASE WHEN report_date > DATE '2026-06-30' THEN DATE '2026-06-30' ELSE report_date END AS report_date,
       CAST(date_diff('day', loss_date, CASE WHEN report_date > DATE '2026-06-30' THEN DATE '2026-06-30' ELSE report_date END) AS INTEGER) AS reporting_delay_days,
       CASE WHEN assignment_date > DATE '2026-06-30' THEN NULL ELSE assignment_date END AS assignment_date,
       CASE WHEN assessment_date > DATE '2026-06-30' THEN NULL ELSE assessment_date END AS assessment_date,
       CASE WHEN decision_date > DATE '2026-06-30' THEN NULL ELSE decision_date END AS decision_date
FROM f
