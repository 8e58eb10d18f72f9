-- Products with a missing, zero or negative price.
SELECT * FROM products WHERE price IS NULL OR price <= 0
