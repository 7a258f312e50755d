-- ACCEPT or QUARANTINE per raw row by amount, date-order and normalised region rules.
WITH r AS (
  SELECT _raw_row_id, claim_id,
         CASE WHEN COALESCE((CASE WHEN regexp_full_match(regexp_replace(claim_amount, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?') THEN TRY_CAST(regexp_replace(claim_amount, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END) > 0, FALSE) THEN 'PASS' ELSE 'FAIL' END AS amount_rule,
         CASE WHEN COALESCE((CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date AS DATE) END) < (CASE WHEN regexp_full_match(loss_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(loss_date AS DATE) END), FALSE) THEN 'FAIL' ELSE 'PASS' END AS date_rule,
         CASE WHEN regexp_replace(region, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND COALESCE(regexp_replace(regexp_replace(region, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Cc}', '', 'g') IN (SELECT region FROM dim_region), FALSE) THEN 'PASS' ELSE 'FAIL' END AS region_rule
  FROM claims_raw)
SELECT *, CASE WHEN amount_rule = 'FAIL' OR date_rule = 'FAIL' OR region_rule = 'FAIL' THEN 'QUARANTINE' ELSE 'ACCEPT' END AS validation_outcome
FROM r
