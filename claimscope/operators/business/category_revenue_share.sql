-- Revenue per category name and its percentage of total revenue.
WITH per_cat AS (
    SELECT c.category_name, CAST(sum(p.price * s.quantity) AS DECIMAL(38,2)) AS total_revenue
    FROM retail_sales s
    JOIN products p ON p.product_id = s.product_id
    JOIN categories c ON c.category_id = p.category_id
    GROUP BY c.category_name
), total AS (
    SELECT CAST(sum(total_revenue) * 100 AS HUGEINT) AS all_cents FROM per_cat
)
SELECT category_name, total_revenue,
       CAST(sign(total_revenue) * ((20000 * abs(CAST(total_revenue * 100 AS HUGEINT)) + all_cents)
            // (2 * nullif(all_cents, 0))) AS DOUBLE) / 100 AS revenue_percentage
FROM per_cat, total
ORDER BY total_revenue DESC NULLS LAST, category_name
