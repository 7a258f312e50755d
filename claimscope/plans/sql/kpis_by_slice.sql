-- Headline measures by product and region for 2026 losses in the High and Critical risk bands.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
s AS (SELECT f.* FROM f WHERE year(f.loss_date) = 2026
        AND f.risk_key IN (SELECT risk_key FROM dim_risk WHERE risk_band IN ('High', 'Critical')))
SELECT p.product, r.region, COUNT(*) AS claims, CAST(SUM(s.total_incurred) AS DECIMAL(28,2)) AS total_incurred,
       AVG(CAST(s.claim_amount AS DOUBLE)) AS average_severity,
       CAST(SUM(s.sla_met_flag) AS DOUBLE) / NULLIF(COUNT(*), 0) AS sla_compliance,
       CAST(SUM(s.fraud_referral_flag) AS DOUBLE) / NULLIF(COUNT(*), 0) AS fraud_referral_rate
FROM s LEFT JOIN dim_product p ON s.product_key = p.product_key
       LEFT JOIN dim_region r ON s.region_key = r.region_key
GROUP BY p.product, r.region
