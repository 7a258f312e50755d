-- The four controlled labels trimmed, emptied to null, then stripped of control characters.
WITH t AS (
  SELECT _raw_row_id,
         regexp_replace(region, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS region,
         regexp_replace(channel, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS channel,
         regexp_replace(claim_type, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS claim_type,
         regexp_replace(claim_status, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS claim_status
  FROM claims_raw)
SELECT _raw_row_id,
       CASE WHEN region = '' THEN NULL ELSE regexp_replace(region, '\p{Cc}', '', 'g') END AS region,
       CASE WHEN channel = '' THEN NULL ELSE regexp_replace(channel, '\p{Cc}', '', 'g') END AS channel,
       CASE WHEN claim_type = '' THEN NULL ELSE regexp_replace(claim_type, '\p{Cc}', '', 'g') END AS claim_type,
       CASE WHEN claim_status = '' THEN NULL ELSE regexp_replace(claim_status, '\p{Cc}', '', 'g') END AS claim_status
FROM t
