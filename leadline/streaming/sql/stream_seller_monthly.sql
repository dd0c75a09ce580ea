-- The stream ends at the batch result.
-- uses: seller_monthly
SELECT * FROM seller_monthly
