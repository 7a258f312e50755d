-- Rows sharing each raw row's claim id, and a duplicate flag.
SELECT _raw_row_id, claim_id, COUNT(*) OVER (PARTITION BY claim_id) AS duplicate_count,
       CAST(COUNT(*) OVER (PARTITION BY claim_id) > 1 AS INTEGER) AS is_duplicate
FROM claims_raw
