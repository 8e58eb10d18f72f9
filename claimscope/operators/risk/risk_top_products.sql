-- Top 10 products with a category and at least 100 distinct sales, by rounded claim rate.
WITH s AS (
    SELECT r.sale_id, r.quantity, p.product_id, p.product_name, c.category_name
    FROM retail_sales r
    JOIN products p ON p.product_id = r.product_id
    JOIN categories c ON c.category_id = p.category_id
), seg AS (
    SELECT s.product_id, s.product_name, s.category_name,
           count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c, sum(s.quantity) AS units
    FROM s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY s.product_id, s.product_name, s.category_name
), base AS (
    SELECT count(DISTINCT r.sale_id) AS e0, count(DISTINCT w.claim_id) AS c0
    FROM retail_sales r LEFT JOIN warranty_claims w ON w.sale_id = r.sale_id
)
SELECT product_id, product_name, category_name, e AS sales_exposure, CAST(units AS BIGINT) AS total_units_sold,
       c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS DOUBLE) / 100 AS claim_rate_pct,
       CAST(sign(c::HUGEINT * e0 - c0::HUGEINT * e)
            * ((20000 * abs(c::HUGEINT * e0 - c0::HUGEINT * e) + e::HUGEINT * e0) // (2 * e::HUGEINT * e0)) AS DOUBLE) / 100
           AS difference_from_portfolio_pct_points
FROM seg, base
WHERE e >= 100
ORDER BY claim_rate_pct DESC, sales_exposure DESC, product_id
LIMIT 10
