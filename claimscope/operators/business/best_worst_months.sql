-- Highest- and lowest-unit months per country and year, ties kept.
WITH monthly AS (
    SELECT st.country, CAST(year(s.sale_date) AS INTEGER) AS sales_year, CAST(month(s.sale_date) AS INTEGER) AS sales_month,
           CAST(sum(s.quantity) AS BIGINT) AS units_sold
    FROM retail_sales s JOIN stores st ON st.store_id = s.store_id
    GROUP BY 1, 2, 3
), w AS (
    SELECT *, max(units_sold) OVER (PARTITION BY country, sales_year) AS hi,
              min(units_sold) OVER (PARTITION BY country, sales_year) AS lo
    FROM monthly
)
SELECT country, sales_year, sales_month, units_sold,
       CASE WHEN units_sold = hi THEN 'Best Month' ELSE 'Worst Month' END AS month_performance
FROM w
WHERE units_sold = hi OR units_sold = lo
ORDER BY country NULLS LAST, sales_year NULLS LAST, sales_month NULLS LAST
