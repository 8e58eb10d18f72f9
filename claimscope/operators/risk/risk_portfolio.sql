-- Portfolio exposure (distinct sale ids over all sales) and distinct linked claims.
WITH base AS (
    SELECT count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM retail_sales s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
)
SELECT e AS total_sales, c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * nullif(e, 0))) AS DOUBLE) / 100 AS overall_claim_rate_pct,
       CAST(sign(c) * ((2000000 * abs(c::HUGEINT) + e) // (2 * nullif(e, 0))) AS DOUBLE) / 10000 AS overall_claim_rate_decimals
FROM base
