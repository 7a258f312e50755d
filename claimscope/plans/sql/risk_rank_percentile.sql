-- Ordinal percentile of the stored score over all claims, and the report-month batch.
WITH f AS (SELECT DISTINCT claim_id, fraud_risk_score, report_date FROM fact_claims),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY fraud_risk_score ASC NULLS FIRST, claim_id ASC) AS pos, COUNT(*) OVER () AS n FROM f)
SELECT claim_id, CAST(round_even(CAST(pos AS DECIMAL(38,0)) / CAST(n AS DECIMAL(38,0)), 6) AS DOUBLE) AS risk_rank_percentile,
       strftime(report_date, '%Y-%m') AS ingestion_batch
FROM r
