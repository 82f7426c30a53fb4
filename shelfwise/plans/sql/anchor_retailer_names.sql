-- One name per retailer with an unarchived row: the smallest in binary order, NULL last.
SELECT retailer_id, min(retailer_name COLLATE "binary") AS retailer_name
FROM retailer_accounts WHERE archived = false GROUP BY retailer_id
