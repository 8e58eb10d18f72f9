-- Claim frequency per category and whole months from launch to sale.
WITH aged AS (
    SELECT category_name, sale_id,
           list_last(list_filter(range(date_diff('month', launch_date, sale_date) - 1, date_diff('month', launch_date, sale_date) + 1),
                                 lambda m: launch_date + to_months(CAST(m AS INTEGER)) <= sale_date)) AS months
    FROM retail_sales JOIN products USING (product_id) JOIN categories USING (category_id)
    WHERE sale_date >= launch_date
), rates AS (
    SELECT category_name, months, count(DISTINCT sale_id) AS n, count(DISTINCT claim_id) AS c
    FROM aged LEFT JOIN warranty_claims USING (sale_id) GROUP BY ALL
)
SELECT category_name, CAST(months AS INTEGER) AS months_since_launch, n AS sales_exposure, c AS total_claims,
       CAST((20000 * c::HUGEINT + n) // (2 * n) AS DOUBLE) / 100 AS claim_rate_pct
FROM rates ORDER BY category_name NULLS FIRST, months_since_launch
