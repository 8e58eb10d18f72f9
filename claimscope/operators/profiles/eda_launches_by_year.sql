-- Product launches per calendar year.
SELECT CAST(year(launch_date) AS INTEGER) AS launch_year, count(*) AS products_launched
FROM products GROUP BY 1 ORDER BY launch_year NULLS LAST
