-- Shares of valid (claim row, sale row) pairs within 30/90/180/365 days, mean and median lag.
WITH pairs AS (
    SELECT CAST(w.claim_date - s.sale_date AS BIGINT) AS lag
    FROM warranty_claims w JOIN retail_sales s ON s.sale_id = w.sale_id
    WHERE w.claim_date IS NOT NULL AND s.sale_date IS NOT NULL AND w.claim_date - s.sale_date >= 0
), agg AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE lag <= 30) AS d30, count(*) FILTER (WHERE lag <= 90) AS d90,
           count(*) FILTER (WHERE lag <= 180) AS d180, count(*) FILTER (WHERE lag <= 365) AS d365,
           sum(lag) AS total_lag, quantile_cont(lag, 0.5) AS med
    FROM pairs
)
SELECT n AS total_claims,
       CAST(sign(d30) * ((20000 * abs(d30::HUGEINT) + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS within_30_days_pct,
       CAST(sign(d90) * ((20000 * abs(d90::HUGEINT) + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS within_90_days_pct,
       CAST(sign(d180) * ((20000 * abs(d180::HUGEINT) + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS within_180_days_pct,
       CAST(sign(d365) * ((20000 * abs(d365::HUGEINT) + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS within_365_days_pct,
       CAST(sign(total_lag) * ((200 * abs(total_lag::HUGEINT) + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS avg_days_to_claim,
       round(med, 2) AS median_days_to_claim
FROM agg
