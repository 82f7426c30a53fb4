-- Current rows with one of four ids (as text) or item group G5.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
)
SELECT retailer_id, dataset_id, id, update_time, item_group_id FROM cur
WHERE id IN ('00001007', '1007', 'SKU-3F1', '90000000000000001007') OR item_group_id = 'G5'
