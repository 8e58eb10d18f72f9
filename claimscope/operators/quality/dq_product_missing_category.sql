-- Products with no category.
SELECT * FROM products WHERE category_id IS NULL
