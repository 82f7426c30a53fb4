-- Distinct current rows of retailer 1001 (which has an active name).
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
), names AS (SELECT DISTINCT retailer_id, retailer_name FROM retailer_accounts WHERE archived = false),
d AS (SELECT DISTINCT COLUMNS(* EXCLUDE (cutoff_time)) FROM cur
      WHERE retailer_id = 1001 AND retailer_id IN (SELECT retailer_id FROM names))
SELECT retailer_id, dataset_id, id, update_time, title, price, custom FROM d
