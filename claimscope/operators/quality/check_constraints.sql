-- Violation counts of keys, references and text lengths (ids 10, product_name 35, repair_status 20, other text 30).
WITH rules AS (
    SELECT 'stores' AS table_name, 'store_id' AS column_name, 'pk_null' AS rule, count(*) FILTER (WHERE store_id IS NULL) AS violations FROM stores
    UNION ALL SELECT 'stores', 'store_id', 'pk_repeat', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)
    UNION ALL SELECT 'stores', 'store_id', 'too_long', count(*) FILTER (WHERE length(store_id) > 10) FROM stores
    UNION ALL SELECT 'stores', 'store_name', 'too_long', count(*) FILTER (WHERE length(store_name) > 30) FROM stores
    UNION ALL SELECT 'stores', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 30) FROM stores
    UNION ALL SELECT 'stores', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 30) FROM stores
    UNION ALL SELECT 'categories', 'category_id', 'pk_null', count(*) FILTER (WHERE category_id IS NULL) FROM categories
    UNION ALL SELECT 'categories', 'category_id', 'pk_repeat', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)
    UNION ALL SELECT 'categories', 'category_id', 'too_long', count(*) FILTER (WHERE length(category_id) > 10) FROM categories
    UNION ALL SELECT 'categories', 'category_name', 'too_long', count(*) FILTER (WHERE length(category_name) > 30) FROM categories
    UNION ALL SELECT 'products', 'product_id', 'pk_null', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'products', 'product_id', 'pk_repeat', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'products', 'product_id', 'too_long', count(*) FILTER (WHERE length(product_id) > 10) FROM products
    UNION ALL SELECT 'products', 'product_name', 'too_long', count(*) FILTER (WHERE length(product_name) > 35) FROM products
    UNION ALL SELECT 'products', 'category_id', 'too_long', count(*) FILTER (WHERE length(category_id) > 10) FROM products
    UNION ALL SELECT 'products', 'category_id', 'fk_missing', count(*) FROM products p WHERE p.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
    UNION ALL SELECT 'retail_sales', 'sale_id', 'pk_null', count(*) FILTER (WHERE sale_id IS NULL) FROM retail_sales
    UNION ALL SELECT 'retail_sales', 'sale_id', 'pk_repeat', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM retail_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)
    UNION ALL SELECT 'retail_sales', 'sale_id', 'too_long', count(*) FILTER (WHERE length(sale_id) > 10) FROM retail_sales
    UNION ALL SELECT 'retail_sales', 'store_id', 'too_long', count(*) FILTER (WHERE length(store_id) > 10) FROM retail_sales
    UNION ALL SELECT 'retail_sales', 'product_id', 'too_long', count(*) FILTER (WHERE length(product_id) > 10) FROM retail_sales
    UNION ALL SELECT 'retail_sales', 'store_id', 'fk_missing', count(*) FROM retail_sales s WHERE s.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id)
    UNION ALL SELECT 'retail_sales', 'product_id', 'fk_missing', count(*) FROM retail_sales s WHERE s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
    UNION ALL SELECT 'warranty_claims', 'claim_id', 'pk_null', count(*) FILTER (WHERE claim_id IS NULL) FROM warranty_claims
    UNION ALL SELECT 'warranty_claims', 'claim_id', 'pk_repeat', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM warranty_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)
    UNION ALL SELECT 'warranty_claims', 'claim_id', 'too_long', count(*) FILTER (WHERE length(claim_id) > 10) FROM warranty_claims
    UNION ALL SELECT 'warranty_claims', 'sale_id', 'too_long', count(*) FILTER (WHERE length(sale_id) > 10) FROM warranty_claims
    UNION ALL SELECT 'warranty_claims', 'repair_status', 'too_long', count(*) FILTER (WHERE length(repair_status) > 20) FROM warranty_claims
    UNION ALL SELECT 'warranty_claims', 'sale_id', 'fk_missing', count(*) FROM warranty_claims w WHERE w.sale_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM retail_sales s WHERE s.sale_id = w.sale_id)
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM rules
ORDER BY table_name, column_name, rule
