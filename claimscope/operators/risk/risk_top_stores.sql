-- Top 10 stores (by id) with at least 100 distinct sales, by rounded claim rate.
WITH s AS (
    SELECT r.sale_id, st.store_id, st.store_name, st.country
    FROM retail_sales r JOIN stores st ON st.store_id = r.store_id
), seg AS (
    SELECT s.store_id, s.store_name, s.country, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY s.store_id, s.store_name, s.country
), base AS (
    SELECT count(DISTINCT r.sale_id) AS e0, count(DISTINCT w.claim_id) AS c0
    FROM retail_sales r LEFT JOIN warranty_claims w ON w.sale_id = r.sale_id
)
SELECT store_id, store_name, country, e AS sales_exposure, c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS DOUBLE) / 100 AS claim_rate_pct,
       CAST(sign(c::HUGEINT * e0 - c0::HUGEINT * e)
            * ((20000 * abs(c::HUGEINT * e0 - c0::HUGEINT * e) + e::HUGEINT * e0) // (2 * e::HUGEINT * e0)) AS DOUBLE) / 100
           AS difference_from_portfolio_pct_points
FROM seg, base
WHERE e >= 100
ORDER BY claim_rate_pct DESC, sales_exposure DESC, store_id
LIMIT 10
