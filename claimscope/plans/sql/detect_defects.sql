-- Every defect of the twelve issue types on every raw row, without a manifest.
SELECT _raw_row_id, claim_id, 'Missing Region' AS issue_type, region AS value FROM claims_raw WHERE (region IS NULL OR regexp_full_match(region, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
UNION ALL
SELECT _raw_row_id, claim_id, 'Missing Claim Amount' AS issue_type, claim_amount AS value FROM claims_raw WHERE (claim_amount IS NULL OR regexp_full_match(claim_amount, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
UNION ALL
SELECT _raw_row_id, claim_id, 'Negative Claim Amount' AS issue_type, claim_amount AS value FROM claims_raw WHERE COALESCE((CASE WHEN regexp_full_match(regexp_replace(claim_amount, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(regexp_replace(claim_amount, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) < 0, FALSE)
UNION ALL
SELECT _raw_row_id, claim_id, 'Blank Channel' AS issue_type, channel AS value FROM claims_raw WHERE (channel IS NULL OR regexp_full_match(channel, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
UNION ALL
SELECT _raw_row_id, claim_id, 'Inconsistent Region Naming' AS issue_type, region AS value FROM claims_raw WHERE NOT (region IS NULL OR regexp_full_match(region, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND NOT COALESCE(region IN (SELECT region FROM dim_region), FALSE)
UNION ALL
SELECT _raw_row_id, claim_id, 'Inconsistent Claim Status' AS issue_type, claim_status AS value FROM claims_raw WHERE NOT (claim_status IS NULL OR regexp_full_match(claim_status, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND NOT COALESCE(claim_status IN (SELECT claim_status FROM dim_status), FALSE)
UNION ALL
SELECT _raw_row_id, claim_id, 'Incorrect Date Ordering' AS issue_type, report_date AS value FROM claims_raw WHERE COALESCE((CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date AS DATE) END) < (CASE WHEN regexp_full_match(loss_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loss_date AS DATE) END), FALSE)
UNION ALL
SELECT _raw_row_id, claim_id, 'Future Settlement Date' AS issue_type, settlement_date AS value FROM claims_raw WHERE COALESCE((CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(settlement_date AS DATE) END) > DATE '2026-08-31', FALSE)
UNION ALL
SELECT _raw_row_id, claim_id, 'Whitespace' AS issue_type, channel AS value FROM claims_raw WHERE COALESCE(regexp_matches(channel, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'), FALSE)
UNION ALL
SELECT _raw_row_id, claim_id, 'Mixed Capitalization' AS issue_type, claim_type AS value FROM claims_raw WHERE (NOT COALESCE(claim_type IN (SELECT claim_type FROM dim_claim_type), FALSE) AND COALESCE(lower(claim_type) IN (SELECT lower(claim_type) FROM dim_claim_type), FALSE))
UNION ALL
SELECT _raw_row_id, claim_id, 'Invalid Claim Type' AS issue_type, claim_type AS value FROM claims_raw WHERE NOT COALESCE(claim_type IN (SELECT claim_type FROM dim_claim_type), FALSE) AND NOT (NOT COALESCE(claim_type IN (SELECT claim_type FROM dim_claim_type), FALSE) AND COALESCE(lower(claim_type) IN (SELECT lower(claim_type) FROM dim_claim_type), FALSE))
UNION ALL
SELECT _raw_row_id, claim_id, 'Duplicate Row', claim_id FROM (SELECT _raw_row_id, claim_id, MIN(_raw_row_id) OVER (PARTITION BY claim_id) AS first_id FROM claims_raw) WHERE _raw_row_id > first_id
