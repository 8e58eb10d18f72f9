-- Claim frequency per exact lifecycle stage (month ends clamp), sales on or after launch.
WITH s AS (
    SELECT r.sale_id,
           CASE WHEN r.sale_date < p.launch_date + INTERVAL 6 MONTH THEN '0-6 Months'
                WHEN r.sale_date < p.launch_date + INTERVAL 12 MONTH THEN '6-12 Months'
                WHEN r.sale_date < p.launch_date + INTERVAL 18 MONTH THEN '12-18 Months'
                ELSE '18+ Months' END AS lifecycle_stage
    FROM retail_sales r JOIN products p ON p.product_id = r.product_id
    WHERE r.sale_date IS NOT NULL AND p.launch_date IS NOT NULL AND r.sale_date >= p.launch_date
), seg AS (
    SELECT s.lifecycle_stage, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY s.lifecycle_stage
)
SELECT lifecycle_stage, e AS sales_exposure, c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS DOUBLE) / 100 AS claim_rate_pct
FROM seg
ORDER BY CASE lifecycle_stage WHEN '0-6 Months' THEN 0 WHEN '6-12 Months' THEN 1 WHEN '12-18 Months' THEN 2 ELSE 3 END
