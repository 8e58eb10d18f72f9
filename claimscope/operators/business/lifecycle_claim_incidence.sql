-- Share of sales with a claim per lifecycle stage. A sale belongs to the first stage that ends after it.
WITH stages(position, lifecycle_stage, months) AS (
    VALUES (1, '0-6 Months', 6), (2, '6-12 Months', 12), (3, '12-18 Months', 18), (4, '18+ Months', NULL)
), claimed AS (
    SELECT DISTINCT sale_id, true AS has_claim FROM warranty_claims
), placed AS (
    SELECT r.sale_id, (SELECT min(position) FROM stages WHERE months IS NULL OR launch_date + to_months(months) > r.sale_date) AS position
    FROM retail_sales r JOIN products USING (product_id)
    WHERE r.sale_date >= launch_date
), counts AS (
    SELECT position, count(*) AS n, count(has_claim) AS k
    FROM (SELECT DISTINCT position, sale_id FROM placed) LEFT JOIN claimed USING (sale_id)
    GROUP BY position
)
SELECT lifecycle_stage, n AS total_sales, k AS sales_with_warranty_claims,
       CAST((20000 * k::HUGEINT + n) // (2 * n) AS DOUBLE) / 100 AS warranty_claim_rate
FROM counts JOIN stages USING (position)
ORDER BY position
