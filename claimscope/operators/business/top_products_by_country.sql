-- The three best-selling products by units in each country.
WITH per_product AS (
    SELECT st.country, p.product_id, p.product_name, CAST(sum(s.quantity) AS BIGINT) AS total_units_sold
    FROM retail_sales s
    JOIN stores st ON st.store_id = s.store_id
    JOIN products p ON p.product_id = s.product_id
    GROUP BY st.country, p.product_id, p.product_name
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_units_sold DESC NULLS LAST, product_id)
                   AS INTEGER) AS product_rank
    FROM per_product
)
SELECT country, product_id, product_name, total_units_sold, product_rank
FROM ranked WHERE product_rank <= 3
ORDER BY country NULLS LAST, product_rank
