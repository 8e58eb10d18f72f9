-- Sales rows dated after the day the check runs.
SELECT * FROM retail_sales WHERE sale_date > current_date
