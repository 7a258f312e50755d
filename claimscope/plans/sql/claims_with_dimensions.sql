-- Descriptive attributes of all nine dimensions on each claim.
WITH f AS (SELECT DISTINCT * FROM fact_claims)
SELECT f.claim_id, p.product, r.region, r.operating_zone, t.claim_type, t.cause_group, h.handler, h.team,
       c.channel, s.supplier, s.supplier_type, st.claim_status, st.stage_group, st.open_status_flag,
       sv.severity_band, rk.risk_band
FROM f LEFT JOIN dim_product p ON f.product_key = p.product_key
       LEFT JOIN dim_region r ON f.region_key = r.region_key
       LEFT JOIN dim_claim_type t ON f.claim_type_key = t.claim_type_key
       LEFT JOIN dim_handler h ON f.handler_key = h.handler_key
       LEFT JOIN dim_channel c ON f.channel_key = c.channel_key
       LEFT JOIN dim_supplier s ON f.supplier_key = s.supplier_key
       LEFT JOIN dim_status st ON f.status_key = st.status_key
       LEFT JOIN dim_severity sv ON f.severity_key = sv.severity_key
       LEFT JOIN dim_risk rk ON f.risk_key = rk.risk_key
