-- Products per category name, empty categories as zero.
SELECT c.category_name, count(p.product_id) AS product_count
FROM categories c LEFT JOIN products p ON p.category_id = c.category_id
GROUP BY c.category_name
ORDER BY product_count DESC, c.category_name NULLS LAST
