-- The spend rows of ads in listed accounts.
SELECT * FROM ad_spend JOIN ad_accounts USING (tenant, account_id) WHERE source_id IS NOT NULL
