-- Sales rows dated before the launch of their product.
SELECT s.sale_id, s.sale_date, s.product_id, p.launch_date
FROM retail_sales s JOIN products p ON p.product_id = s.product_id
WHERE s.sale_date < p.launch_date
