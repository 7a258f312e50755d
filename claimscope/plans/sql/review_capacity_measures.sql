-- The stored-percentile review queue at each capacity.
WITH f AS (SELECT DISTINCT claim_id, risk_rank_percentile, synthetic_fraud_target_flag FROM fact_claims),
c AS (SELECT * FROM (VALUES (5), (10), (15), (20)) v(capacity)),
s AS (
  SELECT c.capacity,
         COUNT(*) FILTER (WHERE CAST(f.risk_rank_percentile AS DECIMAL(12,6)) > CAST(100 - c.capacity AS DECIMAL(12,6)) / 100) AS sel,
         SUM(f.synthetic_fraud_target_flag) FILTER (WHERE CAST(f.risk_rank_percentile AS DECIMAL(12,6)) > CAST(100 - c.capacity AS DECIMAL(12,6)) / 100) AS cap,
         SUM(f.synthetic_fraud_target_flag) AS events, COUNT(*) AS n
  FROM c CROSS JOIN f GROUP BY c.capacity)
SELECT CAST(capacity AS INTEGER) AS capacity, capacity / 100.0 AS capacity_pct, CAST(sel AS BIGINT) AS claims_selected,
       CAST(cap AS BIGINT) AS targets_captured, CAST(events AS BIGINT) AS target_events,
       CAST(cap AS DOUBLE) / NULLIF(sel, 0) AS review_precision,
       CAST(cap AS DOUBLE) / NULLIF(events, 0) AS target_recall,
       1.0 - CAST(cap AS DOUBLE) / NULLIF(sel, 0) AS non_target_review_rate,
       CAST(events AS DOUBLE) / NULLIF(n, 0) AS base_target_rate,
       (CAST(cap AS DOUBLE) / NULLIF(sel, 0)) / NULLIF(CAST(events AS DOUBLE) / NULLIF(n, 0), 0) AS lift_vs_random
FROM s
