-- Non-blank cells of current rows: standard columns (upper-case names, text form)
-- and top-level keys of valid custom objects (strings unquoted, other JSON as written).
WITH cur AS (
  SELECT c.* FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
std AS (
  SELECT retailer_id, dataset_id, product_id, upper(column_name) AS column_name, column_value
  FROM (UNPIVOT (SELECT retailer_id, dataset_id, id AS product_id,
                        COLUMNS(* EXCLUDE (retailer_id, dataset_id, update_time, custom))::VARCHAR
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
cells AS (SELECT * FROM std UNION ALL SELECT * FROM cust)
SELECT retailer_id, dataset_id, product_id, column_name, column_value,
       CASE WHEN contains(column_value, ', and') THEN 'has-comma-space-and'
            WHEN contains(column_value, ', ') THEN 'has-comma-space'
            WHEN contains(column_value, ',') THEN 'has-comma'
            ELSE 'no-comma' END AS type_guess,
       length(column_value)::BIGINT AS value_len
FROM cells
WHERE column_value IS NOT NULL AND trim(column_value, ' ') <> ''
