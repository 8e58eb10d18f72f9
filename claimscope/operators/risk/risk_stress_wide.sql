-- Portfolio claims and claim rates if claims grew by 10, 20 and 30 percent.
WITH base AS (
    SELECT count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id)::HUGEINT AS c
    FROM retail_sales s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
)
SELECT CAST(e AS BIGINT) AS total_sales, CAST(c AS BIGINT) AS total_claims,
       CAST((2 * c * 110 + 100) // 200 AS BIGINT) AS claims_under_10pct_growth,
       CAST((2 * c * 120 + 100) // 200 AS BIGINT) AS claims_under_20pct_growth,
       CAST((2 * c * 130 + 100) // 200 AS BIGINT) AS claims_under_30pct_growth,
       CAST((2 * 100 * c * 110 + e) // (2 * nullif(e, 0)) AS DOUBLE) / 100 AS claim_rate_10pct_growth,
       CAST((2 * 100 * c * 120 + e) // (2 * nullif(e, 0)) AS DOUBLE) / 100 AS claim_rate_20pct_growth,
       CAST((2 * 100 * c * 130 + e) // (2 * nullif(e, 0)) AS DOUBLE) / 100 AS claim_rate_30pct_growth
FROM base
