-- Surrogate keys of seven labels by exact label match.
SELECT r._raw_row_id, CAST(p.product_key AS INTEGER) AS product_key, CAST(g.region_key AS INTEGER) AS region_key,
       CAST(t.claim_type_key AS INTEGER) AS claim_type_key, CAST(c.channel_key AS INTEGER) AS channel_key,
       CAST(s.status_key AS INTEGER) AS status_key, CAST(v.severity_key AS INTEGER) AS severity_key,
       CAST(k.risk_key AS INTEGER) AS risk_key
FROM claims_raw r
  LEFT JOIN dim_product p ON r.product = p.product
  LEFT JOIN dim_region g ON r.region = g.region
  LEFT JOIN dim_claim_type t ON r.claim_type = t.claim_type
  LEFT JOIN dim_channel c ON r.channel = c.channel
  LEFT JOIN dim_status s ON r.claim_status = s.claim_status
  LEFT JOIN dim_severity v ON r.severity_band = v.severity_band
  LEFT JOIN dim_risk k ON r.risk_band = k.risk_band
