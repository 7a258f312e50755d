-- Open backlog: aged counts, backlog share, waiting states and reserve per open claim.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
o AS (SELECT f.*, COALESCE(s.open_status_flag = 1, FALSE) AS is_open FROM f LEFT JOIN dim_status s ON f.status_key = s.status_key),
a AS (
  SELECT COUNT(*) FILTER (WHERE is_open) AS open_claims,
         COUNT(*) FILTER (WHERE is_open AND open_claim_age_days >= 30) AS open_30_plus,
         COUNT(*) FILTER (WHERE is_open AND open_claim_age_days >= 60) AS open_60_plus,
         COUNT(*) FILTER (WHERE status_key = 3) AS awaiting_documents,
         COUNT(*) FILTER (WHERE status_key = 4) AS awaiting_supplier,
         COUNT(*) FILTER (WHERE status_key = 5) AS under_investigation,
         CAST(COALESCE(SUM(reserve_amount), 0) AS DECIMAL(28,2)) AS outstanding_reserve
  FROM o)
SELECT open_claims, open_30_plus, open_60_plus, CAST(open_30_plus AS DOUBLE) / NULLIF(open_claims, 0) AS backlog_pct,
       awaiting_documents, awaiting_supplier, under_investigation, outstanding_reserve,
       CAST(outstanding_reserve AS DOUBLE) / NULLIF(open_claims, 0) AS reserve_per_open_claim
FROM a
