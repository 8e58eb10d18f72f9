-- Claim frequency per (category name, country) pair with sales, against the portfolio.
WITH s AS (
    SELECT r.sale_id, c.category_name, st.country
    FROM retail_sales r
    JOIN products p ON p.product_id = r.product_id
    JOIN categories c ON c.category_id = p.category_id
    JOIN stores st ON st.store_id = r.store_id
), seg AS (
    SELECT s.category_name, s.country, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY s.category_name, s.country
), base AS (
    SELECT count(DISTINCT r.sale_id) AS e0, count(DISTINCT w.claim_id) AS c0
    FROM retail_sales r LEFT JOIN warranty_claims w ON w.sale_id = r.sale_id
)
SELECT category_name, country, e AS sales_exposure, c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS DOUBLE) / 100 AS claim_rate_pct,
       CAST(sign(c::HUGEINT * e0 - c0::HUGEINT * e)
            * ((20000 * abs(c::HUGEINT * e0 - c0::HUGEINT * e) + e::HUGEINT * e0) // (2 * e::HUGEINT * e0)) AS DOUBLE) / 100
           AS difference_from_portfolio_pct_points
FROM seg, base
ORDER BY category_name NULLS LAST, country NULLS LAST
