-- Distinct claims per category and folded repair status, with their share of the category's claims.
WITH sale_categories AS (
    SELECT DISTINCT r.sale_id, c.category_name
    FROM retail_sales r
    JOIN products p ON p.product_id = r.product_id
    JOIN categories c ON c.category_id = p.category_id
), rows AS (
    SELECT sc.category_name, lower(trim(w.repair_status)) AS repair_status, w.claim_id
    FROM warranty_claims w
    LEFT JOIN sale_categories sc ON sc.sale_id = w.sale_id
    WHERE w.claim_id IS NOT NULL
), per_status AS (
    SELECT category_name, repair_status, count(DISTINCT claim_id) AS claims
    FROM rows GROUP BY category_name, repair_status
), per_category AS (
    SELECT category_name, count(DISTINCT claim_id) AS n
    FROM rows GROUP BY category_name
)
SELECT s.category_name, s.repair_status, s.claims,
       CAST((20000 * s.claims + c.n) // (2 * c.n) AS DOUBLE) / 100 AS share_of_category_claims_pct
FROM per_status s
JOIN per_category c ON c.category_name IS NOT DISTINCT FROM s.category_name
ORDER BY s.category_name NULLS LAST, s.claims DESC, s.repair_status NULLS LAST
