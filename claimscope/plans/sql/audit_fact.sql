-- Six row checks over every fact row: rows hit and distinct claims per failing check.
WITH f AS (SELECT *, COUNT(*) OVER (PARTITION BY claim_id) AS copies FROM fact_claims),
hits AS (
  SELECT 'MISSING_CLAIM_ID' AS issue_type, claim_id FROM f WHERE claim_id IS NULL OR regexp_replace(claim_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''
  UNION ALL SELECT 'INVALID_AMOUNT', claim_id FROM f WHERE claim_amount IS NULL OR claim_amount <= 0
  UNION ALL SELECT 'INVALID_REPORT_ORDER', claim_id FROM f WHERE report_date < loss_date
  UNION ALL SELECT 'INVALID_SETTLEMENT_ORDER', claim_id FROM f WHERE settlement_date IS NOT NULL AND settlement_date < report_date
  UNION ALL SELECT 'INCURRED_MISMATCH', claim_id FROM f WHERE abs(total_incurred - (paid_amount + reserve_amount)) > 0.01
  UNION ALL SELECT 'DUPLICATE_CLAIM', claim_id FROM f WHERE copies > 1)
SELECT issue_type, COUNT(*) AS issue_count, COUNT(DISTINCT claim_id) AS affected_claims FROM hits GROUP BY issue_type
