-- Cumulative share of valid claim-sale pairs filed within 30, 90, 180 and 365 days.
WITH pairs AS (
    SELECT CAST(w.claim_date - s.sale_date AS BIGINT) AS lag
    FROM warranty_claims w JOIN retail_sales s ON s.sale_id = w.sale_id
    WHERE w.claim_date - s.sale_date >= 0
), agg AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE lag <= 30) AS d30, count(*) FILTER (WHERE lag <= 90) AS d90,
           count(*) FILTER (WHERE lag <= 180) AS d180, count(*) FILTER (WHERE lag <= 365) AS d365
    FROM pairs
)
SELECT n AS total_claims,
       CAST((20000 * d30::HUGEINT + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS within_30_days,
       CAST((20000 * d90::HUGEINT + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS within_90_days,
       CAST((20000 * d180::HUGEINT + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS within_180_days,
       CAST((20000 * d365::HUGEINT + n) // (2 * nullif(n, 0)) AS DOUBLE) / 100 AS within_365_days
FROM agg
