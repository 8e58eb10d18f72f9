-- Stores with sales ranked by units within their country, ties sharing a rank.
WITH per_store AS (
    SELECT st.country, st.store_id, st.store_name, CAST(sum(s.quantity) AS BIGINT) AS total_units_sold
    FROM retail_sales s JOIN stores st ON st.store_id = s.store_id
    GROUP BY st.country, st.store_id, st.store_name
)
SELECT country, store_id, store_name, total_units_sold,
       CAST(rank() OVER (PARTITION BY country ORDER BY total_units_sold DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM per_store
ORDER BY country NULLS LAST, sales_rank, store_id
