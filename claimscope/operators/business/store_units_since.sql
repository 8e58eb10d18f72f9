-- Units per store id over sales dated on or after 2023-01-01.
SELECT store_id, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM retail_sales WHERE sale_date >= DATE '2023-01-01'
GROUP BY store_id ORDER BY store_id NULLS LAST
