-- First and last sale date.
SELECT min(sale_date) AS earliest_sale, max(sale_date) AS latest_sale FROM retail_sales
