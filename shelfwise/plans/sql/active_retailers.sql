-- Distinct (id, name) of account rows whose archived flag is exactly false.
SELECT DISTINCT retailer_id, retailer_name FROM retailer_accounts WHERE archived = false
