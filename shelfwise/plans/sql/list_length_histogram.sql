-- Rows per list length of retailer 1001's color values with a comma, once per active name.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
), names AS (SELECT DISTINCT retailer_id, retailer_name FROM retailer_accounts WHERE archived = false)
SELECT len(string_split(c.color, ','))::BIGINT AS list_length, count(*)::BIGINT
FROM cur c JOIN names n ON n.retailer_id = c.retailer_id
WHERE c.retailer_id = 1001 AND contains(c.color, ',') GROUP BY 1
