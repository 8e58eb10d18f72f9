-- One row per sale id whose rows are all identical; ids with differing rows are left out.
WITH v AS (SELECT DISTINCT * FROM retail_sales),
     ok AS (SELECT sale_id FROM v GROUP BY sale_id HAVING count(*) = 1)
SELECT v.* FROM v JOIN ok ON ok.sale_id = v.sale_id
