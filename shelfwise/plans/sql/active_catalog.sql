-- Current rows once per active name of their retailer.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
), names AS (SELECT DISTINCT retailer_id, retailer_name FROM retailer_accounts WHERE archived = false)
SELECT c.retailer_id, n.retailer_name, c.dataset_id, c.id, c.update_time
FROM cur c JOIN names n ON n.retailer_id = c.retailer_id
