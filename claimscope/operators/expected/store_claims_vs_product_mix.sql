-- Claims per store, and those expected if each product failed as often as in all stores.
WITH sold AS (
    SELECT DISTINCT store_id, product_id, sale_id FROM retail_sales SEMI JOIN stores USING (store_id) SEMI JOIN products USING (product_id)
), pairs AS (
    SELECT store_id, product_id, count(DISTINCT sale_id) AS e, count(DISTINCT claim_id) AS c
    FROM sold LEFT JOIN warranty_claims USING (sale_id) GROUP BY ALL
), per_store AS (
    SELECT store_id, CAST(sum(e) AS BIGINT) AS e, CAST(sum(c) AS BIGINT) AS c, coalesce(sum(e * usual), 0) AS expected
    FROM pairs JOIN (SELECT product_id, sum(c) / nullif(sum(e), 0) AS usual FROM pairs GROUP BY product_id) USING (product_id)
    GROUP BY store_id
)
SELECT store_id, store_name, country, e AS sales_exposure, c AS total_claims, expected AS expected_claims,
       c / nullif(expected, 0) AS actual_to_expected
FROM per_store JOIN stores USING (store_id) ORDER BY store_id
