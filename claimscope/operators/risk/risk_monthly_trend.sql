-- Claim frequency per month of sale and the change of the rounded rate from the previous month.
WITH seg AS (
    SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month_start,
           count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM retail_sales s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY 1
), q AS (
    SELECT *, sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS rq FROM seg
), prev AS (
    SELECT *, lag(rq) OVER (ORDER BY month_start NULLS LAST) AS pq FROM q
)
SELECT month_start, e AS sales_exposure, c AS total_claims, CAST(rq AS DOUBLE) / 100 AS claim_rate_pct,
       CAST(sign(rq - pq) * ((20000 * abs(rq - pq) + pq) // (2 * nullif(pq, 0))) AS DOUBLE) / 100 AS mom_change_pct
FROM prev
ORDER BY month_start NULLS LAST
