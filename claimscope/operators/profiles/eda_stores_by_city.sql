-- Stores per (country, city) pair.
SELECT country, city, count(*) AS store_count FROM stores GROUP BY country, city
ORDER BY country NULLS LAST, store_count DESC, city NULLS LAST
