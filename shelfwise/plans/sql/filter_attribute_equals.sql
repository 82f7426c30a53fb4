-- Retailer 1001's current rows whose availability is exactly 'in stock'.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
)
SELECT dataset_id, id, update_time, availability FROM cur WHERE retailer_id = 1001 AND availability = 'in stock'
