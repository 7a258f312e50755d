-- Top ten product x claim type x region segments by incurred within each product, with shares.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
s AS (
  SELECT p.product, t.claim_type, r.region, COUNT(*) AS claims,
         CAST(SUM(f.paid_amount) AS DECIMAL(28,2)) AS paid,
         CAST(SUM(f.reserve_amount) AS DECIMAL(28,2)) AS outstanding_reserve,
         CAST(SUM(f.total_incurred) AS DECIMAL(28,2)) AS total_incurred,
         AVG(CAST(f.claim_amount AS DOUBLE)) AS average_severity,
         CAST(COALESCE(SUM(CASE WHEN f.claim_amount >= 250000 THEN f.total_incurred END), 0) AS DECIMAL(28,2)) AS large_loss_exposure
  FROM f JOIN dim_product p ON f.product_key = p.product_key
         JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         JOIN dim_region r ON f.region_key = r.region_key
  GROUP BY 1, 2, 3),
k AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY product ORDER BY total_incurred DESC NULLS LAST) AS INTEGER) AS exposure_rank,
         CAST(SUM(total_incurred) OVER (PARTITION BY product) AS DECIMAL(28,2)) AS product_incurred,
         CAST(SUM(outstanding_reserve) OVER () AS DECIMAL(28,2)) AS portfolio_reserve
  FROM s)
SELECT product, claim_type, region, claims, paid, outstanding_reserve, total_incurred, average_severity,
       large_loss_exposure, exposure_rank, product_incurred, portfolio_reserve,
       CAST(total_incurred AS DOUBLE) / NULLIF(CAST(product_incurred AS DOUBLE), 0) AS share_of_product_incurred,
       CAST(outstanding_reserve AS DOUBLE) / NULLIF(CAST(portfolio_reserve AS DOUBLE), 0) AS share_of_portfolio_reserve
FROM k WHERE exposure_rank <= 10
