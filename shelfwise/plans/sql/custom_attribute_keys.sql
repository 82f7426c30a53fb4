-- Rows carrying each exact custom key, and rows with a non-blank value.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
valid AS (
  SELECT * FROM cur
  WHERE custom IS NOT NULL AND json_valid(custom)
    AND coalesce(try(json_type(custom)), '') = 'OBJECT'
    AND len(json_keys(custom)) = len(list_distinct(json_keys(custom)))
),
keys AS (
  SELECT v.retailer_id, v.dataset_id, j.key,
         count(*)::BIGINT AS rows_with_key,
         sum(CASE WHEN j.type <> 'NULL'
                   AND trim(CASE j.type WHEN 'VARCHAR' THEN j.value ->> '$' ELSE j.value::VARCHAR END, ' ') <> ''
                  THEN 1 ELSE 0 END)::BIGINT AS rows_with_value
  FROM valid v, json_each(v.custom) j GROUP BY ALL
)
SELECT * FROM keys
