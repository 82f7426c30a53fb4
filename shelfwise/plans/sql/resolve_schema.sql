-- Deduplicated declarations with every dataset name, once per dataset_info row.
WITH dedup AS (
  SELECT retailer_id, dataset_id, column_name, column_type FROM (
    SELECT retailer_id, dataset_id, column_name, data_type AS column_type,
           row_number() OVER (PARTITION BY retailer_id, dataset_id, lower(column_name)
                              ORDER BY column_name COLLATE "binary" ASC NULLS LAST,
                                       data_type COLLATE "binary" ASC NULLS LAST) AS rn
    FROM dataset_columns) WHERE rn = 1
),
dnames AS (SELECT DISTINCT retailer_id, dataset_id, dataset_name FROM named_dataset_columns),
resolved AS (
  SELECT d.retailer_id, d.dataset_id, n.dataset_name, d.column_name, d.column_type
  FROM dedup d
  LEFT JOIN dnames n ON n.retailer_id = d.retailer_id AND n.dataset_id = d.dataset_id
  JOIN dataset_info i ON i.dataset_id = d.dataset_id
)
SELECT * FROM resolved
