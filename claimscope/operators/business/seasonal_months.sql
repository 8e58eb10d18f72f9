-- Months of the year whose mean monthly units strictly beat the country's mean month.
WITH monthly AS (
    SELECT st.country, year(s.sale_date) AS y, CAST(month(s.sale_date) AS INTEGER) AS month_number,
           sum(s.quantity) AS units
    FROM retail_sales s JOIN stores st ON st.store_id = s.store_id
    WHERE s.sale_date IS NOT NULL AND st.country IS NOT NULL
    GROUP BY 1, 2, 3
), per_month AS (
    SELECT country, month_number, sum(units)::HUGEINT AS ms, count(units) AS mn FROM monthly GROUP BY 1, 2
), per_country AS (
    SELECT country, sum(units)::HUGEINT AS cs, count(units) AS cn FROM monthly GROUP BY 1
)
SELECT m.country, m.month_number,
       CAST(sign(ms) * ((200 * abs(ms) + mn) // (2 * mn)) AS DOUBLE) / 100 AS avg_monthly_units,
       CAST(sign(cs) * ((200 * abs(cs) + cn) // (2 * cn)) AS DOUBLE) / 100 AS country_avg_monthly_sales
FROM per_month m JOIN per_country c ON c.country = m.country
WHERE mn > 0 AND ms * cn > cs * mn
ORDER BY m.country, CAST(ms AS DOUBLE) / mn DESC, m.month_number
