-- Category-name risk scored against the portfolio rate over joined rows.
WITH wide AS (
    SELECT s.sale_id, s.sale_date, s.store_id, s.product_id, s.quantity,
           st.store_name, st.city, st.country, p.product_name, p.category_id, p.launch_date, p.price, c.category_name,
           w.claim_id, w.claim_date, w.repair_status,
           CASE WHEN w.claim_id IS NOT NULL THEN 1 ELSE 0 END AS has_claim,
           CAST(w.claim_date - s.sale_date AS INTEGER) AS days_to_claim,
           CAST(year(s.sale_date) AS INTEGER) AS sale_year,
           strftime(s.sale_date, '%Y-%m') AS sale_month,
           CAST(12 * (year(s.sale_date) - year(p.launch_date)) + (month(s.sale_date) - month(p.launch_date)) AS INTEGER)
               AS launch_months_ago,
           CASE WHEN p.price IS NULL OR p.price < 0 THEN NULL WHEN p.price < 500 THEN 'Under 500'
                WHEN p.price < 1000 THEN '500-999' WHEN p.price < 1500 THEN '1000-1499' ELSE '1500+' END AS price_segment
    FROM retail_sales s
    LEFT JOIN stores st ON st.store_id = s.store_id
    LEFT JOIN products p ON p.product_id = s.product_id
    LEFT JOIN categories c ON c.category_id = p.category_id
    LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
), features AS (
    SELECT *, CASE WHEN launch_months_ago IS NULL OR launch_months_ago < -1 THEN NULL
                   WHEN launch_months_ago < 6 THEN '0-6 Months' WHEN launch_months_ago < 12 THEN '6-12 Months'
                   WHEN launch_months_ago < 18 THEN '12-18 Months' ELSE '18+ Months' END AS lifecycle_stage
    FROM wide
), pw AS (
    SELECT CAST(sum(has_claim) AS DOUBLE) / count(*) * 100.0 AS pw FROM features
), g AS (
    SELECT category_name, count(DISTINCT sale_id) AS sales_exposure, CAST(sum(has_claim) AS BIGINT) AS claims,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
    FROM features GROUP BY category_name HAVING count(DISTINCT sale_id) >= 100
), r AS (
    SELECT *, CAST(claims AS DOUBLE) / sales_exposure * 100.0 AS claim_rate_pct FROM g
)
SELECT category_name, sales_exposure, claims, units_sold, claim_rate_pct,
       claim_rate_pct - pw AS difference_from_portfolio_pct_points,
       (claim_rate_pct - pw) * sqrt(CAST(sales_exposure AS DOUBLE)) AS relative_risk_index,
       'category_name' AS group_type
FROM r, pw
ORDER BY relative_risk_index DESC, sales_exposure DESC, category_name NULLS LAST
