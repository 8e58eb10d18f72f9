-- Sales rows with a missing, zero or negative quantity.
SELECT * FROM retail_sales WHERE quantity IS NULL OR quantity <= 0
