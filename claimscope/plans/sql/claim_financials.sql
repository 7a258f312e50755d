-- Approved, reserve and incurred under the reserving rule, reserve rounded half-even to cents.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
p AS (
  SELECT f.*,
         CAST(COALESCE(f.claim_amount >= 100000, FALSE) AS INTEGER)
         + CAST(COALESCE(f.claim_amount >= 250000, FALSE) AS INTEGER)
         + CAST(COALESCE(t.claim_type IN ('Fire', 'Liability', 'Flood', 'Weather'), FALSE) AS INTEGER)
         + CAST(COALESCE(d.product = 'Agricultural', FALSE) AS INTEGER) AS points
  FROM f LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
         LEFT JOIN dim_product d ON f.product_key = d.product_key),
r AS (
  SELECT *, CAST(GREATEST(approved_amount * (CASE WHEN points >= 3 THEN 1.08 ELSE 1.02 END) - paid_amount,
                          0.12 * claim_amount) * 10000 AS HUGEINT) AS v
  FROM p),
q AS (
  SELECT *, CASE WHEN v >= 0 THEN v // 100 + CASE WHEN v % 100 > 50 OR (v % 100 = 50 AND (v // 100) % 2 = 1) THEN 1 ELSE 0 END
                 ELSE -((-v) // 100 + CASE WHEN (-v) % 100 > 50 OR ((-v) % 100 = 50 AND ((-v) // 100) % 2 = 1) THEN 1 ELSE 0 END) END AS cents
  FROM r),
o AS (
  SELECT claim_id,
         CAST(CASE WHEN status_key = 8 THEN 0 ELSE approved_amount END AS DECIMAL(18,2)) AS approved_amount,
         CAST(CASE WHEN status_key IN (7, 8, 9) THEN 0 WHEN claim_amount IS NULL THEN NULL
                   ELSE CAST(cents AS DECIMAL(38,0)) / 100 END AS DECIMAL(18,2)) AS reserve_amount,
         paid_amount
  FROM q)
SELECT claim_id, approved_amount, reserve_amount, CAST(paid_amount + reserve_amount AS DECIMAL(18,2)) AS total_incurred FROM o
