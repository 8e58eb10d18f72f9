-- Transactions, units and exact mean units per transaction.
WITH a AS (SELECT count(*) AS t, sum(quantity)::HUGEINT AS u, count(quantity) AS n FROM retail_sales)
SELECT t AS total_transactions, CAST(u AS BIGINT) AS total_units_sold,
       CAST(sign(u) * ((200 * abs(u) + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100 AS avg_units_per_transaction
FROM a
