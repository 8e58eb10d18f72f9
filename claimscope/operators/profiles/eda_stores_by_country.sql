-- Stores per country value as stored.
SELECT country, count(*) AS store_count FROM stores GROUP BY country ORDER BY store_count DESC, country NULLS LAST
