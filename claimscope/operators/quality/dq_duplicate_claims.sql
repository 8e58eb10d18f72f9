-- Claim ids on more than one claim row.
SELECT claim_id, count(*) AS count FROM warranty_claims GROUP BY claim_id HAVING count(*) > 1 ORDER BY count DESC, claim_id
