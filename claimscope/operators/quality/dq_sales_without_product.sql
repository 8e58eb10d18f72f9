-- Sales rows whose product is missing or unknown.
SELECT s.* FROM retail_sales s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
