-- Caseload, open workload, claim value, settlement time and service rates per handler.
WITH f AS (SELECT DISTINCT * FROM fact_claims)
SELECT h.handler_key, h.handler, h.team, COUNT(*) AS claims_handled,
       COUNT(*) FILTER (WHERE s.open_status_flag = 1) AS open_workload,
       AVG(CAST(f.claim_amount AS DOUBLE)) AS average_claim_value,
       AVG(CAST(f.settlement_days AS DOUBLE)) AS settlement_days,
       AVG(CAST(f.sla_met_flag AS DOUBLE)) AS sla_compliance,
       AVG(CAST(f.reopened_flag AS DOUBLE)) AS reopen_rate,
       AVG(CAST(f.complaint_flag AS DOUBLE)) AS complaint_rate
FROM f JOIN dim_handler h ON f.handler_key = h.handler_key
       JOIN dim_status s ON f.status_key = s.status_key
GROUP BY h.handler_key, h.handler, h.team
