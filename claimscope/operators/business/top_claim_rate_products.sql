-- Ten products with the highest rounded claim rate among those with at least 100 distinct sales.
WITH seg AS (
    SELECT p.product_id, p.product_name, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM retail_sales s
    JOIN products p ON p.product_id = s.product_id
    LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY p.product_id, p.product_name
)
SELECT product_id, product_name, e AS total_sales, c AS warranty_claims,
       CAST((20000 * c::HUGEINT + e) // (2 * e) AS DOUBLE) / 100 AS warranty_claim_rate
FROM seg WHERE e >= 100
ORDER BY warranty_claim_rate DESC, total_sales DESC, product_id
LIMIT 10
