-- Transactions and units per calendar year of sale.
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM retail_sales GROUP BY 1 ORDER BY sale_year NULLS LAST
