-- Units per store and sale year with the previous present year's units and growth.
WITH per_year AS (
    SELECT st.store_id, st.store_name, CAST(year(s.sale_date) AS INTEGER) AS sales_year,
           CAST(sum(s.quantity) AS BIGINT) AS units_sold
    FROM retail_sales s JOIN stores st ON st.store_id = s.store_id
    GROUP BY st.store_id, st.store_name, year(s.sale_date)
), prev AS (
    SELECT *, lag(units_sold) OVER (PARTITION BY store_id ORDER BY sales_year NULLS LAST) AS previous_year_units
    FROM per_year
)
SELECT store_id, store_name, sales_year, units_sold, previous_year_units,
       CAST(sign((units_sold - previous_year_units) * previous_year_units)
            * ((20000 * abs(units_sold::HUGEINT - previous_year_units) + abs(previous_year_units))
               // (2 * nullif(abs(previous_year_units), 0))) AS DOUBLE) / 100 AS yoy_growth_percentage
FROM prev
ORDER BY store_id, sales_year NULLS LAST
