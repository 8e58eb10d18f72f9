-- Stores lacking a city or a country.
SELECT * FROM stores WHERE city IS NULL OR country IS NULL
