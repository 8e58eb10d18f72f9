-- Claim frequency per year of sale.
WITH seg AS (
    SELECT CAST(year(s.sale_date) AS INTEGER) AS sale_year,
           count(DISTINCT s.sale_id) AS e, count(DISTINCT w.claim_id) AS c
    FROM retail_sales s LEFT JOIN warranty_claims w ON w.sale_id = s.sale_id
    GROUP BY 1
)
SELECT sale_year, e AS sales_exposure, c AS total_claims,
       CAST(sign(c) * ((20000 * abs(c::HUGEINT) + e) // (2 * e)) AS DOUBLE) / 100 AS claim_rate_pct
FROM seg
ORDER BY sale_year NULLS LAST
