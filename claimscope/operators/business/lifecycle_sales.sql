-- Products, transactions, units and mean units per exact lifecycle stage.
-- A sale belongs to the first stage that ends after it.
WITH stages(position, lifecycle_stage, months) AS (
    VALUES (1, '0-6 Months', 6), (2, '6-12 Months', 12), (3, '12-18 Months', 18), (4, '18+ Months', 120000)
), ends AS (
    SELECT product_id, launch_date, position,
           CASE WHEN months < 120000 THEN launch_date + to_months(months) END AS until
    FROM products CROSS JOIN stages
    WHERE launch_date IS NOT NULL
), placed AS (
    SELECT s.rowid_, any_value(s.product_id) AS product_id, any_value(s.sale_id) AS sale_id,
           any_value(s.quantity) AS quantity, min(position) AS position
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM retail_sales) s
    JOIN ends ON ends.product_id = s.product_id AND s.sale_date >= launch_date AND (until IS NULL OR s.sale_date < until)
    GROUP BY s.rowid_
)
SELECT lifecycle_stage, count(DISTINCT product_id) AS products, count(DISTINCT sale_id) AS sales_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sign(sum(quantity)) * ((200 * abs(sum(quantity)) + count(quantity)) // (2 * nullif(count(quantity), 0))) AS DOUBLE)
           / 100 AS avg_units_per_transaction
FROM placed JOIN stages USING (position)
GROUP BY position, lifecycle_stage
ORDER BY position
