-- Bühlmann-Straub credibility-weighted claim frequency per product with sales.
WITH seg AS (
    SELECT p.product_id, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM retail_sales s
    JOIN products p ON p.product_id = s.product_id
    LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY p.product_id
), r AS (
    SELECT *, CAST(c AS DOUBLE) / CAST(e AS DOUBLE) AS r FROM seg
), t AS (
    SELECT count(*) AS n, CAST(sum(e) AS DOUBLE) AS e, CAST(sum(c) AS DOUBLE) AS c,
           sum(CAST(e AS DOUBLE) ^ 2) AS e2 FROM seg
), ss AS (
    SELECT sum(r.e * (r.r - t.c / t.e) ^ 2) AS ss FROM r, t
), params AS (
    SELECT t.c / t.e AS m,
           CASE WHEN t.n >= 2 THEN greatest((ss.ss - (t.n - 1) * (t.c / t.e)) / (t.e - t.e2 / t.e), 0.0) ELSE 0.0 END AS a
    FROM t, ss
), z AS (
    SELECT r.*, params.m, CASE WHEN params.a > 0 THEN r.e / (r.e + params.m / params.a) ELSE 0.0 END AS z
    FROM r, params
)
SELECT product_id, e AS sales_exposure, c AS total_claims, r * 100.0 AS raw_rate_pct, z AS credibility,
       (z * r + (1.0 - z) * m) * 100.0 AS credible_rate_pct
FROM z ORDER BY product_id
