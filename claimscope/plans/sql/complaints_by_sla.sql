-- Complaint rate for claims that met their SLA and for those that missed it.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
flags AS (SELECT * FROM (VALUES (0), (1)) v(sla_met_flag)),
g AS (SELECT sla_met_flag, COUNT(*) AS claims, AVG(CAST(complaint_flag AS DOUBLE)) AS complaint_rate
      FROM f WHERE sla_met_flag IN (0, 1) GROUP BY sla_met_flag)
SELECT CAST(flags.sla_met_flag AS INTEGER) AS sla_met_flag, CAST(COALESCE(g.claims, 0) AS BIGINT) AS claims,
       COALESCE(g.complaint_rate, 0.0) AS complaint_rate
FROM flags LEFT JOIN g ON flags.sla_met_flag = g.sla_met_flag
