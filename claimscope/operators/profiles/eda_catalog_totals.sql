-- Number of products and of categories.
SELECT (SELECT count(*) FROM products) AS total_products, (SELECT count(*) FROM categories) AS total_categories
