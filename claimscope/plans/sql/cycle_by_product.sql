-- Median settlement days per product, with the slowest and fastest product.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
g AS (
  SELECT d.product, COUNT(*) AS settled_claims,
         quantile_cont(CAST(f.settlement_days AS DOUBLE), 0.5) AS median_settlement_days
  FROM f LEFT JOIN dim_product d ON f.product_key = d.product_key
  WHERE f.settlement_days IS NOT NULL GROUP BY d.product)
SELECT product, settled_claims, median_settlement_days,
       ROW_NUMBER() OVER (ORDER BY median_settlement_days DESC NULLS LAST, product ASC NULLS LAST) = 1 AS is_slowest,
       ROW_NUMBER() OVER (ORDER BY median_settlement_days ASC NULLS LAST, product ASC NULLS LAST) = 1 AS is_fastest
FROM g
