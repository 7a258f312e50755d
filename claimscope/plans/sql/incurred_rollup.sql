-- Claims, incurred and mean severity by product and claim type with subtotals and a total.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
l AS (SELECT p.product, t.claim_type, f.total_incurred, f.claim_amount
      FROM f LEFT JOIN dim_product p ON f.product_key = p.product_key
             LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key)
SELECT 'detail' AS level, product, claim_type, COUNT(*) AS claims, CAST(SUM(total_incurred) AS DECIMAL(28,2)) AS total_incurred,
       AVG(CAST(claim_amount AS DOUBLE)) AS average_severity FROM l GROUP BY product, claim_type
UNION ALL
SELECT 'product', product, NULL, COUNT(*), CAST(SUM(total_incurred) AS DECIMAL(28,2)), AVG(CAST(claim_amount AS DOUBLE))
FROM l GROUP BY product
UNION ALL
SELECT 'total', NULL, NULL, COUNT(*), CAST(SUM(total_incurred) AS DECIMAL(28,2)), AVG(CAST(claim_amount AS DOUBLE)) FROM l
