-- Integer date keys, stage durations and lifecycle stage of each raw row.
WITH t AS (
  SELECT _raw_row_id, claim_status, CASE WHEN regexp_full_match(loss_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loss_date AS DATE) END AS ld, CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date AS DATE) END AS rd, CASE WHEN regexp_full_match(assignment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(assignment_date AS DATE) END AS ad,
         CASE WHEN regexp_full_match(assessment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(assessment_date AS DATE) END AS sd, CASE WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(decision_date AS DATE) END AS dd, CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(settlement_date AS DATE) END AS td
  FROM claims_raw)
SELECT _raw_row_id, CAST(strftime(ld, '%Y%m%d') AS INTEGER) AS loss_date_key,
       CAST(strftime(rd, '%Y%m%d') AS INTEGER) AS report_date_key,
       COALESCE(CAST(strftime(td, '%Y%m%d') AS INTEGER), 0) AS settlement_date_key,
       CAST(date_diff('day', rd, ad) AS INTEGER) AS assignment_days,
       CAST(date_diff('day', ad, sd) AS INTEGER) AS assessment_days,
       CAST(date_diff('day', sd, dd) AS INTEGER) AS decision_days,
       claim_status AS lifecycle_stage
FROM t
