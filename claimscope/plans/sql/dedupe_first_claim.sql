-- The raw row with the lowest raw row number per claim id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY _raw_row_id) AS rn FROM claims_raw)
WHERE rn = 1
