-- Claims per product and month, and those expected from the age of the units sold.
WITH filed AS (
    SELECT claim_id, claim_date, sale_id FROM warranty_claims WHERE claim_date <= current_date
), last AS (
    SELECT date_trunc('month', max(claim_date)) AS m FROM filed
), sold AS (
    SELECT r.product_id AS p, r.sale_id, r.sale_date, date_trunc('month', r.sale_date) AS s
    FROM retail_sales r JOIN products USING (product_id), last WHERE date_trunc('month', r.sale_date) <= last.m
), n AS (
    SELECT p, s, count(DISTINCT sale_id) AS n FROM sold GROUP BY p, s
), a AS (
    SELECT p, s, date_trunc('month', claim_date) AS t, count(DISTINCT claim_id) AS claims
    FROM sold JOIN filed USING (sale_id) WHERE claim_date >= sale_date GROUP BY ALL
), cells AS (
    SELECT n.p, n.s, n.n, n.s + to_months(CAST(k AS INTEGER)) AS t, k, coalesce(a.claims, 0) AS claims
    FROM (SELECT n.*, unnest(range(0, date_diff('month', s, m) + 1)) AS k FROM n, last) n
    LEFT JOIN a ON a.p = n.p AND a.s = n.s AND a.t = n.s + to_months(CAST(k AS INTEGER))
), usual AS (
    SELECT k, sum(claims) / sum(n) AS h FROM cells GROUP BY k
), rows AS (
    SELECT p, t, CAST(sum(claims) AS BIGINT) AS claims, sum(n * h) AS expected FROM cells JOIN usual USING (k) GROUP BY p, t
)
SELECT p AS product_id, CAST(t AS DATE) AS claim_month, claims, expected AS expected_claims,
       CASE WHEN expected >= 5 THEN (claims - expected) / sqrt(expected) END AS standard_score
FROM rows ORDER BY product_id, claim_month
