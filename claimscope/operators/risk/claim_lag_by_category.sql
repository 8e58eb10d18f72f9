-- Claim delay per category name over valid (claim row, sale row) pairs.
WITH pairs AS (
    SELECT c.category_name, CAST(w.claim_date - r.sale_date AS BIGINT) AS lag
    FROM warranty_claims w
    JOIN retail_sales r ON r.sale_id = w.sale_id
    JOIN products p ON p.product_id = r.product_id
    JOIN categories c ON c.category_id = p.category_id
    WHERE w.claim_date IS NOT NULL AND r.sale_date IS NOT NULL AND w.claim_date - r.sale_date >= 0
), agg AS (
    SELECT category_name, count(*) AS n,
           count(*) FILTER (WHERE lag <= 30) AS d30, count(*) FILTER (WHERE lag <= 365) AS d365,
           sum(lag) AS total_lag, quantile_cont(lag, 0.5) AS med
    FROM pairs GROUP BY category_name
)
SELECT category_name, n AS total_claims,
       CAST(sign(d30) * ((20000 * abs(d30::HUGEINT) + n) // (2 * n)) AS DOUBLE) / 100 AS within_30_days_pct,
       CAST(sign(d365) * ((20000 * abs(d365::HUGEINT) + n) // (2 * n)) AS DOUBLE) / 100 AS within_365_days_pct,
       CAST(sign(total_lag) * ((200 * abs(total_lag::HUGEINT) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_days_to_claim,
       round(med, 2) AS median_days_to_claim
FROM agg
ORDER BY category_name NULLS LAST
