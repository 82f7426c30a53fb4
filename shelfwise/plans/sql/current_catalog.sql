-- Current rows: at or after a cutoff of the dataset, in a dataset with an unarchived info row.
SELECT c.retailer_id, c.dataset_id, c.id, c.update_time, e.cutoff_time, c.custom, c.title, c.product_type
FROM product_catalog c
JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
JOIN dataset_info i ON i.dataset_id = c.dataset_id
WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
