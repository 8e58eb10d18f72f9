-- Sales rows whose store is missing or unknown.
SELECT s.* FROM retail_sales s WHERE NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_id = s.store_id)
