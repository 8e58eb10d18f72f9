-- Offending-row count of each data-quality check, checked on the day the audit runs.
SELECT 'dq_duplicate_sales' AS check_name, count(*) AS violations FROM (SELECT sale_id FROM retail_sales GROUP BY sale_id HAVING count(*) > 1)
UNION ALL SELECT 'dq_duplicate_claims', count(*) FROM (SELECT claim_id FROM warranty_claims GROUP BY claim_id HAVING count(*) > 1)
UNION ALL SELECT 'dq_sales_without_store', count(*) FROM retail_sales s WHERE NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id)
UNION ALL SELECT 'dq_sales_without_product', count(*) FROM retail_sales s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
UNION ALL SELECT 'dq_claims_without_sale', count(*) FROM warranty_claims w WHERE NOT EXISTS (SELECT 1 FROM retail_sales s WHERE s.sale_id = w.sale_id)
UNION ALL SELECT 'dq_invalid_quantity', count(*) FROM retail_sales WHERE quantity IS NULL OR quantity <= 0
UNION ALL SELECT 'dq_invalid_price', count(*) FROM products WHERE price IS NULL OR price <= 0
UNION ALL SELECT 'dq_claim_before_sale', count(*) FROM warranty_claims w JOIN retail_sales s ON s.sale_id = w.sale_id WHERE w.claim_date < s.sale_date
UNION ALL SELECT 'dq_sale_before_launch', count(*) FROM retail_sales s JOIN products p ON p.product_id = s.product_id WHERE s.sale_date < p.launch_date
UNION ALL SELECT 'dq_store_missing_location', count(*) FROM stores WHERE city IS NULL OR country IS NULL
UNION ALL SELECT 'dq_product_missing_category', count(*) FROM products WHERE category_id IS NULL
UNION ALL SELECT 'dq_future_sales', count(*) FROM retail_sales WHERE sale_date > current_date
