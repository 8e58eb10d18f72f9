-- Claims per repair status and its exact share of all claim rows, rounded to 2 places.
WITH s AS (SELECT repair_status, count(*) AS claim_count FROM warranty_claims GROUP BY repair_status),
     t AS (SELECT count(*) AS n FROM warranty_claims)
SELECT repair_status, claim_count,
       CAST((20000 * claim_count::HUGEINT + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS percentage_of_claims
FROM s, t
ORDER BY claim_count DESC, repair_status NULLS LAST
