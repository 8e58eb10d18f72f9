-- Claim rows whose sale is missing or unknown.
SELECT w.* FROM warranty_claims w WHERE NOT EXISTS (SELECT 1 FROM retail_sales s WHERE s.sale_id = w.sale_id)
