-- Complexity points and label from amount, claim type and product.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
p AS (
  SELECT f.claim_id,
         CAST(COALESCE(f.claim_amount >= 100000, FALSE) AS INTEGER)
         + CAST(COALESCE(f.claim_amount >= 250000, FALSE) AS INTEGER)
         + CAST(COALESCE(t.claim_type IN ('Fire', 'Liability', 'Flood', 'Weather'), FALSE) AS INTEGER)
         + CAST(COALESCE(d.product = 'Agricultural', FALSE) AS INTEGER) AS complexity_points
  FROM f LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         LEFT JOIN dim_product d ON f.product_key = d.product_key)
SELECT claim_id, CAST(complexity_points AS INTEGER) AS complexity_points,
       CASE WHEN complexity_points <= 1 THEN 'Standard' WHEN complexity_points = 2 THEN 'Moderate'
            WHEN complexity_points = 3 THEN 'Complex' ELSE 'Specialist' END AS claim_complexity
FROM p
