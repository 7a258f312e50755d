-- Claims visible to the regional role: Gauteng, Western Cape and KwaZulu-Natal.
WITH f AS (SELECT DISTINCT claim_id, region_key FROM fact_claims)
SELECT f.claim_id, f.region_key, d.region
FROM f JOIN dim_region d ON f.region_key = d.region_key
WHERE d.region IN ('Gauteng', 'Western Cape', 'KwaZulu-Natal')
