-- How many sales and claims rows are clean, repeated, or bad for which reason.
WITH store_ids AS (
    SELECT s.store_id AS given, coalesce(any_value(e.store_id), CASE WHEN count(DISTINCT f.store_id) = 1 THEN any_value(f.store_id) END) AS id
    FROM (SELECT DISTINCT store_id FROM retail_sales WHERE store_id IS NOT NULL) s
    LEFT JOIN stores e ON e.store_id = s.store_id
    LEFT JOIN stores f ON lower(trim(f.store_id, ' ')) = lower(trim(s.store_id, ' '))
    GROUP BY s.store_id
), product_ids AS (
    SELECT s.product_id AS given, coalesce(any_value(e.product_id), CASE WHEN count(DISTINCT f.product_id) = 1 THEN any_value(f.product_id) END) AS id
    FROM (SELECT DISTINCT product_id FROM retail_sales WHERE product_id IS NOT NULL) s
    LEFT JOIN products e ON e.product_id = s.product_id
    LEFT JOIN products f ON lower(trim(f.product_id, ' ')) = lower(trim(s.product_id, ' '))
    GROUP BY s.product_id
), sales AS (
    SELECT r.*, st.id AS store, pr.id AS product,
           CASE WHEN sale_date IS NULL THEN 'null_date' WHEN sale_date > current_date THEN 'future_date'
                WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' WHEN st.id IS NULL THEN 'unknown_store'
                WHEN pr.id IS NULL THEN 'unknown_product' END AS reason
    FROM retail_sales r LEFT JOIN store_ids st ON st.given = r.store_id LEFT JOIN product_ids pr ON pr.given = r.product_id
), sale_groups AS (
    SELECT sale_id, min(sale_date) AS sale_date, count(*) AS n, count(DISTINCT (sale_date, store, product, quantity)) AS kinds
    FROM sales WHERE reason IS NULL GROUP BY sale_id
), claims AS (
    SELECT w.*, CASE WHEN claim_date IS NULL THEN 'null_date' WHEN claim_date > current_date THEN 'future_date'
                     WHEN g.sale_id IS NULL THEN 'unknown_sale' WHEN claim_date < g.sale_date THEN 'before_sale' END AS reason
    FROM warranty_claims w LEFT JOIN sale_groups g ON g.sale_id = w.sale_id AND g.kinds = 1
), claim_groups AS (
    SELECT claim_id, count(*) AS n, count(DISTINCT (claim_date, sale_id, coalesce('s' || lower(trim(repair_status, ' ')), ''))) AS kinds
    FROM claims WHERE reason IS NULL GROUP BY claim_id
), groups AS (
    SELECT 'retail_sales' AS table_name, n, kinds FROM sale_groups
    UNION ALL SELECT 'warranty_claims', n, kinds FROM claim_groups
), counts AS (
    SELECT 'retail_sales' AS table_name, reason AS outcome, count(*) AS n FROM sales WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'warranty_claims', reason, count(*) FROM claims WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT table_name, 'conflicting_id', sum(n) FROM groups WHERE kinds > 1 GROUP BY table_name
    UNION ALL SELECT table_name, 'repeated', sum(n - 1) FROM groups WHERE kinds = 1 GROUP BY table_name
    UNION ALL SELECT table_name, 'clean', count(*) FROM groups WHERE kinds = 1 GROUP BY table_name
), outcomes(table_name, outcome) AS (
    VALUES ('retail_sales', 'null_date'), ('retail_sales', 'future_date'), ('retail_sales', 'bad_quantity'), ('retail_sales', 'unknown_store'),
           ('retail_sales', 'unknown_product'), ('retail_sales', 'conflicting_id'), ('retail_sales', 'repeated'), ('retail_sales', 'clean'),
           ('warranty_claims', 'null_date'), ('warranty_claims', 'future_date'), ('warranty_claims', 'unknown_sale'),
           ('warranty_claims', 'before_sale'), ('warranty_claims', 'conflicting_id'), ('warranty_claims', 'repeated'), ('warranty_claims', 'clean')
)
SELECT table_name, outcome, CAST(coalesce(n, 0) AS BIGINT) AS row_count
FROM outcomes LEFT JOIN counts USING (table_name, outcome)
ORDER BY table_name, outcome
