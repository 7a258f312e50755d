-- Handler indices against the all-handler baseline and the balanced effectiveness score.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
b AS (
  SELECT CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT handler_key), 0) AS load,
         CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla,
         1 - CAST(SUM(reopened_flag) AS DOUBLE) / COUNT(*) - CAST(SUM(complaint_flag) AS DOUBLE) / COUNT(*) AS quality,
         AVG(CAST(claim_amount AS DOUBLE)) AS severity
  FROM f),
h AS (
  SELECT handler_key,
         CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT handler_key), 0) AS load,
         CAST(SUM(sla_met_flag) AS DOUBLE) / COUNT(*) AS sla,
         1 - CAST(SUM(reopened_flag) AS DOUBLE) / COUNT(*) - CAST(SUM(complaint_flag) AS DOUBLE) / COUNT(*) AS quality,
         AVG(CAST(claim_amount AS DOUBLE)) AS severity
  FROM f GROUP BY handler_key),
i AS (
  SELECT h.handler_key, h.load / NULLIF(b.load, 0) AS throughput_index, h.sla / NULLIF(b.sla, 0) AS service_index,
         h.quality / NULLIF(b.quality, 0) AS quality_index, h.severity / NULLIF(b.severity, 0) AS complexity_index
  FROM h CROSS JOIN b)
SELECT handler_key, throughput_index, service_index, quality_index, complexity_index,
       0.25 * LEAST(COALESCE(throughput_index, 0), 1.5) + 0.35 * LEAST(COALESCE(service_index, 0), 1.5)
       + 0.25 * LEAST(COALESCE(quality_index, 0), 1.5) + 0.15 * LEAST(COALESCE(complexity_index, 0), 1.5) AS balanced_score
FROM i
