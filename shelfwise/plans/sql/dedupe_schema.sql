-- One declaration per retailer, dataset and lower-cased name.
WITH dedup AS (
  SELECT retailer_id, dataset_id, column_name, column_type FROM (
    SELECT retailer_id, dataset_id, column_name, data_type AS column_type,
           row_number() OVER (PARTITION BY retailer_id, dataset_id, lower(column_name)
                              ORDER BY column_name COLLATE "binary" ASC NULLS LAST,
                                       data_type COLLATE "binary" ASC NULLS LAST) AS rn
    FROM dataset_columns) WHERE rn = 1
)
SELECT * FROM dedup
