-- Fact key values and supplier home regions with no member in their dimension.
SELECT 'product_key' AS key_column, CAST(f.product_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL) GROUP BY f.product_key
UNION ALL
SELECT 'region_key' AS key_column, CAST(f.region_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.region_key IS NOT NULL AND f.region_key NOT IN (SELECT region_key FROM dim_region WHERE region_key IS NOT NULL) GROUP BY f.region_key
UNION ALL
SELECT 'claim_type_key' AS key_column, CAST(f.claim_type_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.claim_type_key IS NOT NULL AND f.claim_type_key NOT IN (SELECT claim_type_key FROM dim_claim_type WHERE claim_type_key IS NOT NULL) GROUP BY f.claim_type_key
UNION ALL
SELECT 'handler_key' AS key_column, CAST(f.handler_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.handler_key IS NOT NULL AND f.handler_key NOT IN (SELECT handler_key FROM dim_handler WHERE handler_key IS NOT NULL) GROUP BY f.handler_key
UNION ALL
SELECT 'channel_key' AS key_column, CAST(f.channel_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.channel_key IS NOT NULL AND f.channel_key NOT IN (SELECT channel_key FROM dim_channel WHERE channel_key IS NOT NULL) GROUP BY f.channel_key
UNION ALL
SELECT 'supplier_key' AS key_column, CAST(f.supplier_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.supplier_key IS NOT NULL AND f.supplier_key NOT IN (SELECT supplier_key FROM dim_supplier WHERE supplier_key IS NOT NULL) GROUP BY f.supplier_key
UNION ALL
SELECT 'status_key' AS key_column, CAST(f.status_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.status_key IS NOT NULL AND f.status_key NOT IN (SELECT status_key FROM dim_status WHERE status_key IS NOT NULL) GROUP BY f.status_key
UNION ALL
SELECT 'severity_key' AS key_column, CAST(f.severity_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.severity_key IS NOT NULL AND f.severity_key NOT IN (SELECT severity_key FROM dim_severity WHERE severity_key IS NOT NULL) GROUP BY f.severity_key
UNION ALL
SELECT 'risk_key' AS key_column, CAST(f.risk_key AS INTEGER) AS key_value, COUNT(*) AS rows_affected FROM fact_claims f WHERE f.risk_key IS NOT NULL AND f.risk_key NOT IN (SELECT risk_key FROM dim_risk WHERE risk_key IS NOT NULL) GROUP BY f.risk_key
UNION ALL
SELECT 'home_region_key', CAST(home_region_key AS INTEGER), COUNT(*) FROM dim_supplier WHERE home_region_key IS NOT NULL AND home_region_key NOT IN (SELECT region_key FROM dim_region WHERE region_key IS NOT NULL) GROUP BY home_region_key
