-- Lowest, highest and exact mean list price rounded half away from zero to cents.
WITH a AS (
    SELECT min(price) AS lo, max(price) AS hi, sum(CAST(price * 100 AS HUGEINT)) AS s, count(*) AS n
    FROM products WHERE price IS NOT NULL
)
SELECT lo AS minimum_price, hi AS maximum_price,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS average_price
FROM a
