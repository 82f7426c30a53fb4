-- Products with two or more current rows.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
)
SELECT retailer_id, dataset_id, id, count(*)::BIGINT, count(DISTINCT update_time)::BIGINT, max(update_time)
FROM cur GROUP BY ALL HAVING count(*) >= 2
