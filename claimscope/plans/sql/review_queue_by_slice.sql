-- The ranked queue inside every product, region and loss month, beside the stored-percentile queue.
WITH f AS (SELECT DISTINCT * FROM fact_claims),
s AS (
  SELECT 'product' AS slicer, product AS member, f.* FROM f LEFT JOIN dim_product USING (product_key)
  UNION ALL SELECT 'region', region, f.* FROM f LEFT JOIN dim_region USING (region_key)
  UNION ALL SELECT 'month', strftime(loss_date, '%Y-%m'), f.* FROM f),
q AS (
  SELECT *, COUNT(*) OVER (PARTITION BY slicer, member) AS slice_claims,
         row_number() OVER (PARTITION BY slicer, member
                            ORDER BY fraud_risk_score DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_id) AS queue_position
  FROM s)
SELECT slicer, member, claim_id, slice_claims, queue_position,
       (SELECT MIN(c) FROM unnest([5, 10, 15, 20]) t(c) WHERE (queue_position - 1) * 100 < slice_claims * c) AS ranked_capacity,
       (SELECT MIN(c) FROM unnest([5, 10, 15, 20]) t(c)
        WHERE CAST(risk_rank_percentile AS DECIMAL(12,6)) * 100 > 100 - c) AS stored_capacity
FROM q
