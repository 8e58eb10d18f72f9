-- Distinct claims by month of sale and months from sale to claim, with cumulative counts,
-- cumulative claim frequency and development factors (claims filed on or before today).
WITH filed AS (
    SELECT claim_id, sale_id, year(claim_date) * 12 + month(claim_date) - 1 AS cm
    FROM warranty_claims
    WHERE claim_date IS NOT NULL AND claim_date <= current_date
), bounds AS (
    SELECT max(cm) AS end_m FROM filed
), sale_months AS (
    SELECT DISTINCT sale_id, year(sale_date) * 12 + month(sale_date) - 1 AS sm
    FROM retail_sales
    WHERE sale_date IS NOT NULL AND sale_id IS NOT NULL
), exposure AS (
    SELECT sm, count(*) AS e FROM sale_months GROUP BY sm
), first_k AS (
    SELECT s.sm, f.claim_id, min(f.cm - s.sm) AS k
    FROM filed f JOIN sale_months s ON s.sale_id = f.sale_id
    WHERE f.claim_id IS NOT NULL AND f.cm >= s.sm
    GROUP BY s.sm, f.claim_id
), new_claims AS (
    SELECT sm, k, count(*) AS n FROM first_k GROUP BY sm, k
), cells AS (
    SELECT e.sm, e.e, unnest(generate_series(0, b.end_m - e.sm)) AS k
    FROM exposure e, bounds b
    WHERE e.sm <= b.end_m
), tri AS (
    SELECT c.sm, c.k, c.e, coalesce(n.n, 0) AS n,
           sum(coalesce(n.n, 0)) OVER (PARTITION BY c.sm ORDER BY c.k) AS cum
    FROM cells c LEFT JOIN new_claims n ON n.sm = c.sm AND n.k = c.k
)
SELECT make_date(CAST(sm // 12 AS INTEGER), CAST(sm % 12 + 1 AS INTEGER), 1) AS sale_month,
       k AS development_month,
       e AS sales_exposure,
       n AS new_claims,
       cum AS cumulative_claims,
       CAST((20000 * cum + e) // (2 * e) AS DOUBLE) / 100 AS cumulative_claim_rate_pct,
       CASE WHEN k = 0 OR cum - n = 0 THEN NULL
            ELSE CAST((20000 * cum + (cum - n)) // (2 * (cum - n)) AS DOUBLE) / 10000 END AS development_factor
FROM tri
ORDER BY sale_month, development_month
