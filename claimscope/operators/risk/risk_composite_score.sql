-- Top 10 products (E >= 100) by (rate - P) * sqrt(E), all from unrounded rates.
WITH s AS (
    SELECT r.sale_id, p.product_id, p.product_name
    FROM retail_sales r JOIN products p ON p.product_id = r.product_id
), seg AS (
    SELECT s.product_id, s.product_name, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY s.product_id, s.product_name
), base AS (
    SELECT count(DISTINCT r.sale_id) AS e0, count(DISTINCT w.claim_id) AS c0
    FROM retail_sales r LEFT JOIN warranty_claims w ON w.sale_id = r.sale_id
)
SELECT product_id, product_name, e AS sales_exposure, c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS DOUBLE) / 100 AS claim_rate_pct,
       CAST(sign(c::HUGEINT * e0 - c0::HUGEINT * e)
            * ((20000 * abs(c::HUGEINT * e0 - c0::HUGEINT * e) + e::HUGEINT * e0) // (2 * e::HUGEINT * e0)) AS DOUBLE) / 100
           AS difference_from_portfolio_pct_points,
       round((CAST(c AS DOUBLE) * 100.0 / CAST(e AS DOUBLE) - CAST(c0 AS DOUBLE) * 100.0 / CAST(e0 AS DOUBLE))
             * sqrt(CAST(e AS DOUBLE)), 2) AS composite_risk_score
FROM seg, base
WHERE e >= 100
ORDER BY composite_risk_score DESC, sales_exposure DESC, product_id
LIMIT 10
