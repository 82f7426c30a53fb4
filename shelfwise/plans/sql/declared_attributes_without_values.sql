-- Declarations of datasets with current rows whose attribute never has a value.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
std AS (
  SELECT retailer_id, dataset_id, product_id, upper(column_name) AS column_name,
         nullif(column_value, '<<NULL>>') AS column_value
  FROM (UNPIVOT (SELECT retailer_id, dataset_id, id AS product_id,
                        coalesce(COLUMNS(* EXCLUDE (retailer_id, dataset_id, update_time, custom, cutoff_time))::VARCHAR,
                                 '<<NULL>>')
                 FROM cur)
        ON COLUMNS(* EXCLUDE (retailer_id, dataset_id, product_id))
        INTO NAME column_name VALUE column_value)
),
valid AS (
  SELECT * FROM cur
  WHERE custom IS NOT NULL AND json_valid(custom)
    AND coalesce(try(json_type(custom)), '') = 'OBJECT'
    AND len(json_keys(custom)) = len(list_distinct(json_keys(custom)))
),
cust AS (
  SELECT v.retailer_id, v.dataset_id, v.id AS product_id, j.key AS column_name,
         CASE j.type WHEN 'VARCHAR' THEN j.value ->> '$' WHEN 'NULL' THEN NULL ELSE j.value::VARCHAR END AS column_value
  FROM valid v, json_each(v.custom) j
),
raw_cells AS (SELECT * FROM std UNION ALL SELECT * FROM cust),
cells AS (
  SELECT retailer_id, dataset_id, product_id, column_name, column_value,
         CASE WHEN contains(column_value, ', and') THEN 'has-comma-space-and'
              WHEN contains(column_value, ', ') THEN 'has-comma-space'
              WHEN contains(column_value, ',') THEN 'has-comma'
              ELSE 'no-comma' END AS type_guess,
         length(column_value)::BIGINT AS value_len
  FROM raw_cells
  WHERE column_value IS NOT NULL AND trim(column_value, ' ') <> ''
), dedup AS (
  SELECT retailer_id, dataset_id, column_name, column_type FROM (
    SELECT retailer_id, dataset_id, column_name, data_type AS column_type,
           row_number() OVER (PARTITION BY retailer_id, dataset_id, lower(column_name)
                              ORDER BY column_name COLLATE "binary" ASC NULLS LAST,
                                       data_type COLLATE "binary" ASC NULLS LAST) AS rn
    FROM dataset_columns) WHERE rn = 1
)
SELECT d.retailer_id, d.dataset_id, d.column_name, d.column_type FROM dedup d
WHERE EXISTS (SELECT 1 FROM cur c WHERE c.retailer_id = d.retailer_id AND c.dataset_id = d.dataset_id)
  AND NOT EXISTS (SELECT 1 FROM cells x WHERE x.retailer_id = d.retailer_id AND x.dataset_id = d.dataset_id
                  AND upper(x.column_name) = upper(d.column_name))
