-- Values of attributes with one to ten distinct non-blank values; blank means NULL, a custom JSON null or text that is
-- empty after trimming spaces.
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
g AS (SELECT retailer_id, dataset_id, column_name,
             list_sort(list(DISTINCT trim(column_value, ' ')) FILTER (WHERE column_value IS NOT NULL AND trim(column_value, ' ') <> '')) AS vals,
             bool_or(column_value IS NULL OR trim(column_value, ' ') = '') AS has_blank
      FROM raw_cells GROUP BY ALL)
SELECT retailer_id, dataset_id, column_name, vals, has_blank, len(vals) = 1 FROM g
WHERE len(vals) BETWEEN 1 AND 10
