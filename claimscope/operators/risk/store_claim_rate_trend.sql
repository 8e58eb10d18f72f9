-- Claim frequency per store (by id) and year of sale, against all sales of the same year
-- and the store's own previous year with sales.
WITH s AS (
    SELECT r.sale_id, st.store_id, st.store_name, st.country, CAST(year(r.sale_date) AS INTEGER) AS sale_year
    FROM retail_sales r
    JOIN stores st ON st.store_id = r.store_id
), seg AS (
    SELECT s.store_id, s.store_name, s.country, s.sale_year,
           count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY s.store_id, s.store_name, s.country, s.sale_year
), yr AS (
    SELECT CAST(year(r.sale_date) AS INTEGER) AS sale_year,
           count(DISTINCT r.sale_id) AS e0, count(DISTINCT w.claim_id) AS c0
    FROM retail_sales r LEFT JOIN warranty_claims w ON w.sale_id = r.sale_id
    GROUP BY 1
), prev AS (
    SELECT seg.*, yr.e0, yr.c0,
           lag(seg.e) OVER (PARTITION BY seg.store_id, seg.store_name, seg.country ORDER BY seg.sale_year NULLS LAST) AS pe,
           lag(seg.c) OVER (PARTITION BY seg.store_id, seg.store_name, seg.country ORDER BY seg.sale_year NULLS LAST) AS pc
    FROM seg LEFT JOIN yr ON yr.sale_year IS NOT DISTINCT FROM seg.sale_year
)
SELECT store_id, store_name, country, sale_year,
       e AS sales_exposure, c AS total_claims,
       CAST((20000 * c::HUGEINT + e) // (2 * e) AS DOUBLE) / 100 AS claim_rate_pct,
       CAST((20000 * c0::HUGEINT + e0) // (2 * e0) AS DOUBLE) / 100 AS year_claim_rate_pct,
       CAST(sign(c::HUGEINT * e0 - c0::HUGEINT * e)
            * ((20000 * abs(c::HUGEINT * e0 - c0::HUGEINT * e) + e::HUGEINT * e0) // (2 * e::HUGEINT * e0)) AS DOUBLE) / 100
           AS difference_from_year_pct_points,
       CASE WHEN sale_year IS NULL OR pe IS NULL THEN NULL
            ELSE CAST(sign(c::HUGEINT * pe - pc::HUGEINT * e)
                      * ((20000 * abs(c::HUGEINT * pe - pc::HUGEINT * e) + e::HUGEINT * pe) // (2 * e::HUGEINT * pe)) AS DOUBLE) / 100
       END AS change_from_previous_year_pct_points
FROM prev
ORDER BY store_id NULLS LAST, store_name NULLS LAST, country NULLS LAST, sale_year NULLS LAST
