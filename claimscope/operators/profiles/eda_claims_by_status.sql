-- Claims per repair status as stored.
SELECT repair_status, count(*) AS claim_count FROM warranty_claims GROUP BY repair_status
ORDER BY claim_count DESC, repair_status NULLS LAST
