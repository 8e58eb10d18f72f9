-- Claim-sale pairs of the same sale id where the claim is dated before the sale.
SELECT w.claim_id, w.claim_date, w.sale_id, s.sale_date
FROM warranty_claims w JOIN retail_sales s ON s.sale_id = w.sale_id
WHERE w.claim_date < s.sale_date
