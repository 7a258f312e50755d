-- Raw rows not listed as duplicate copies in the manifest.
SELECT * FROM claims_raw
WHERE _raw_row_id NOT IN (SELECT raw_row_id FROM defect_manifest WHERE issue_type = 'Duplicate Row' AND raw_row_id IS NOT NULL)
