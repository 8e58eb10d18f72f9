-- Sale ids on more than one sales row.
SELECT sale_id, count(*) AS count FROM retail_sales GROUP BY sale_id HAVING count(*) > 1 ORDER BY count DESC, sale_id
