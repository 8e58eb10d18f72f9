-- Headline totals over sales with a known product, all distinct claims, and latest-year revenue growth.
WITH sold AS (
    SELECT s.sale_id, s.quantity, CASE WHEN s.sale_date <= current_date THEN year(s.sale_date) END AS y, p.price * s.quantity AS rev
    FROM retail_sales s JOIN products p ON p.product_id = s.product_id
), totals AS (
    SELECT count(DISTINCT sale_id) AS e, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
    FROM sold
), claims AS (
    SELECT count(DISTINCT claim_id) AS c FROM warranty_claims
), yearly AS (
    SELECT y, CAST(sum(rev) * 100 AS HUGEINT) AS rev_cents FROM sold WHERE y IS NOT NULL GROUP BY y
), growth AS (
    SELECT y, rev_cents, lag(rev_cents) OVER (ORDER BY y) AS prev FROM yearly
), latest AS (
    SELECT * FROM growth ORDER BY y DESC LIMIT 1
)
SELECT t.e AS total_sales, t.units AS total_units_sold, t.revenue AS total_revenue, c.c AS total_warranty_claims,
       CAST(sign(c.c) * ((20000 * abs(c.c::HUGEINT) + t.e) // (2 * nullif(t.e, 0))) AS DOUBLE) / 100
           AS overall_warranty_claim_rate,
       CAST(l.y AS INTEGER) AS most_recent_year,
       CAST(sign((l.rev_cents - l.prev) * l.prev)
            * ((20000 * abs(l.rev_cents - l.prev) + abs(l.prev)) // (2 * nullif(abs(l.prev), 0))) AS DOUBLE) / 100
           AS most_recent_yoy_revenue_growth_pct
FROM totals t CROSS JOIN claims c LEFT JOIN latest l ON TRUE
