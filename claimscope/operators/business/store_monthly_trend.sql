-- Monthly units per store over the last four years of data, running total and growth.
WITH cutoff AS (
    SELECT CAST(max(sale_date) - INTERVAL 48 MONTH AS DATE) AS d FROM retail_sales WHERE sale_date <= current_date
), monthly AS (
    SELECT st.store_id, st.store_name, CAST(date_trunc('month', s.sale_date) AS DATE) AS sales_month,
           CAST(sum(s.quantity) AS BIGINT) AS monthly_units
    FROM retail_sales s JOIN stores st ON st.store_id = s.store_id, cutoff
    WHERE s.sale_date BETWEEN cutoff.d AND current_date
    GROUP BY st.store_id, st.store_name, date_trunc('month', s.sale_date)
), w AS (
    SELECT *, CAST(sum(monthly_units) OVER (PARTITION BY store_id ORDER BY sales_month) AS BIGINT) AS running_total_units,
           lag(monthly_units) OVER (PARTITION BY store_id ORDER BY sales_month) AS previous_month_units
    FROM monthly
)
SELECT store_id, store_name, sales_month, monthly_units, running_total_units, previous_month_units,
       CAST(sign((monthly_units - previous_month_units) * previous_month_units)
            * ((20000 * abs(monthly_units::HUGEINT - previous_month_units) + abs(previous_month_units))
               // (2 * nullif(abs(previous_month_units), 0))) AS DOUBLE) / 100 AS mom_growth_percentage
FROM w
ORDER BY store_id, sales_month
