-- Stores whose rounded claim rate exceeds the unrounded company-wide rate.
WITH seg AS (
    SELECT s.store_id, count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM retail_sales s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY s.store_id
), base AS (
    SELECT count(DISTINCT s.sale_id) AS e0, count(DISTINCT w.claim_id) AS c0
    FROM retail_sales s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
), rated AS (
    SELECT st.store_id, st.store_name, st.country, seg.e, seg.c,
           (20000 * seg.c::HUGEINT + seg.e) // (2 * seg.e) AS q, base.e0, base.c0
    FROM seg JOIN stores st ON st.store_id = seg.store_id CROSS JOIN base
)
SELECT store_id, store_name, country, e AS total_sales, c AS warranty_claims,
       CAST(q AS DOUBLE) / 100 AS store_claim_rate,
       CAST((20000 * c0::HUGEINT + e0) // (2 * e0) AS DOUBLE) / 100 AS company_claim_rate
FROM rated
WHERE q * e0 > 10000 * c0::HUGEINT
ORDER BY store_claim_rate DESC, store_id
