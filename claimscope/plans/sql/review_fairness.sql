-- How often the review queue selects claims of each product, region, claim type and channel.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
q AS (
  SELECT *, COUNT(*) OVER () AS n, row_number() OVER (
           ORDER BY fraud_risk_score DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_id) AS place
  FROM f LEFT JOIN dim_product USING (product_key) LEFT JOIN dim_region USING (region_key)
         LEFT JOIN dim_claim_type USING (claim_type_key) LEFT JOIN dim_channel USING (channel_key)),
c AS (SELECT q.*, capacity_pct, (place - 1) * 100 < n * capacity_pct AS chosen
      FROM q CROSS JOIN (VALUES (5), (10), (15), (20)) t(capacity_pct)),
m AS (
  SELECT 'product' AS attribute, product AS member, * FROM c UNION ALL SELECT 'region', region, * FROM c
  UNION ALL SELECT 'claim_type', claim_type, * FROM c UNION ALL SELECT 'channel', channel, * FROM c),
t AS (
  SELECT capacity_pct, attribute, member, COUNT(*) AS claims, COUNT(*) FILTER (chosen) AS claims_selected,
         SUM(synthetic_fraud_target_flag) AS targets,
         COALESCE(SUM(synthetic_fraud_target_flag) FILTER (chosen), 0) AS targets_captured
  FROM m GROUP BY ALL)
SELECT capacity_pct, attribute, member, claims, claims_selected, claims_selected / claims AS selection_rate,
       (claims_selected / claims) / (SUM(claims_selected) OVER w / SUM(claims) OVER w) AS selection_ratio,
       targets / claims AS target_rate, CAST(targets_captured AS BIGINT) AS targets_captured,
       targets_captured / NULLIF(claims_selected, 0) AS review_precision, targets_captured / NULLIF(targets, 0) AS target_recall
FROM t WINDOW w AS (PARTITION BY capacity_pct, attribute)
