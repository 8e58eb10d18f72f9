-- Claims each month's sales will have in the end, from the growth of earlier months' claims.
WITH filed AS (
    SELECT DISTINCT claim_id, claim_date, sale_id FROM warranty_claims WHERE claim_date <= current_date
), last AS (
    SELECT date_trunc('month', max(claim_date)) AS m FROM filed
), sold AS (
    SELECT DISTINCT sale_id, sale_date, date_trunc('month', sale_date) AS s FROM retail_sales, last WHERE date_trunc('month', sale_date) <= last.m
), exposure AS (
    SELECT s, count(DISTINCT sale_id) AS n, date_diff('month', s, any_value(m)) AS reached FROM sold, last GROUP BY s
), cells AS (
    SELECT s, n, reached, unnest(range(0, reached + 1)) AS a FROM exposure
), c AS (
    SELECT cells.s, cells.n, cells.reached, cells.a,
           (SELECT count(DISTINCT f.claim_id) FROM filed f JOIN sold USING (sale_id)
            WHERE sold.s = cells.s AND f.claim_date >= sold.sale_date AND date_diff('month', sold.s, date_trunc('month', f.claim_date)) <= cells.a) AS claims
    FROM cells
), growth AS (
    SELECT x.a, coalesce(sum(y.claims) / nullif(sum(x.claims), 0), 1) AS f FROM c x JOIN c y ON y.s = x.s AND y.a = x.a + 1 GROUP BY x.a
), ultimate AS (
    SELECT CAST(s AS DATE) AS sale_month, n AS sales_exposure, claims AS reported_claims,
           claims * coalesce((SELECT product(f) FROM growth WHERE growth.a >= c.reached), 1) AS ultimate_claims
    FROM c WHERE a = reached
)
SELECT *, 100 * ultimate_claims / nullif(sales_exposure, 0) AS ultimate_rate_pct FROM ultimate ORDER BY sale_month
