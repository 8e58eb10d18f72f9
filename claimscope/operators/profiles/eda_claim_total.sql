-- Number of claim rows.
SELECT count(*) AS total_warranty_claims FROM warranty_claims
