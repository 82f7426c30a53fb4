-- JSON value types per exact custom key of current rows with a valid custom object.
WITH cur AS (
  SELECT c.* FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
valid AS (
  SELECT * FROM cur
  WHERE custom IS NOT NULL AND json_valid(custom)
    AND coalesce(try(json_type(custom)), '') = 'OBJECT'
    AND len(json_keys(custom)) = len(list_distinct(json_keys(custom)))
)
SELECT v.retailer_id, v.dataset_id, j.key,
       CASE j.type WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*)::BIGINT
FROM valid v, json_each(v.custom) j
GROUP BY ALL
