-- Slicer choices for month, product, region and risk band with their display order.
SELECT DISTINCT 'month' AS slicer, strftime(CAST(m AS DATE), '%Y-%m') AS member,
       CAST(year(m) * 100 + month(m) AS INTEGER) AS sort_order
FROM generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) t(m)
UNION ALL SELECT DISTINCT 'product', product, CAST(product_key AS INTEGER) FROM dim_product
UNION ALL SELECT DISTINCT 'region', region, CAST(region_key AS INTEGER) FROM dim_region
UNION ALL SELECT DISTINCT 'risk_band', risk_band, CAST(risk_order AS INTEGER) FROM dim_risk
