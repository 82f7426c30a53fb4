-- Unarchived accounts named like retailer 1001 or 'no such shop' (fewer than 100 match).
SELECT retailer_id, retailer_name, archived FROM retailer_accounts
WHERE archived = false AND retailer_name IN (
  SELECT retailer_name FROM retailer_accounts WHERE retailer_id = 1001 AND retailer_name IS NOT NULL
  UNION SELECT 'no such shop')
