-- Distinct sales, distinct linked claims and claim rate per category name.
WITH seg AS (
    SELECT c.category_name, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM retail_sales s
    JOIN products p ON p.product_id = s.product_id
    JOIN categories c ON c.category_id = p.category_id
    LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY c.category_name
)
SELECT category_name, e AS total_sales, c AS warranty_claims,
       CAST((20000 * c::HUGEINT + e) // (2 * e) AS DOUBLE) / 100 AS warranty_claim_rate
FROM seg
ORDER BY warranty_claim_rate DESC, category_name
