-- Claim frequency for every grouping set of (category name, country, price band).
WITH s AS (
    SELECT r.sale_id, c.category_name, st.country,
           CASE WHEN p.price < 500 THEN 'Under 500' WHEN p.price < 1000 THEN '500-999'
                WHEN p.price < 1500 THEN '1000-1499' ELSE '1500+' END AS price_segment
    FROM retail_sales r
    JOIN products p ON p.product_id = r.product_id
    JOIN categories c ON c.category_id = p.category_id
    JOIN stores st ON st.store_id = r.store_id
), j AS (
    SELECT s.*, w.claim_id FROM s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
), g AS (
    SELECT concat_ws(',', CASE WHEN grouping(category_name) = 0 THEN 'category_name' END,
                          CASE WHEN grouping(country) = 0 THEN 'country' END,
                          CASE WHEN grouping(price_segment) = 0 THEN 'price_segment' END) AS level,
           category_name, country, price_segment,
           count(DISTINCT sale_id) AS e, count(DISTINCT claim_id) AS c
    FROM j
    GROUP BY CUBE (category_name, country, price_segment)
)
SELECT level, category_name, country, price_segment, e AS sales_exposure, c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS DOUBLE) / 100 AS claim_rate_pct
FROM g
ORDER BY level, category_name NULLS LAST, country NULLS LAST, price_segment NULLS LAST
