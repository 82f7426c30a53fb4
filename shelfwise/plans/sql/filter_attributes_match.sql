-- Retailer 1001's current rows where fits_models equals fits_models_alt.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
vflag AS (
  SELECT *, coalesce(custom IS NOT NULL AND json_valid(custom)
                     AND coalesce(try(json_type(custom)), '') = 'OBJECT'
                     AND try(len(json_keys(custom)) = len(list_distinct(json_keys(custom)))), false) AS is_valid
  FROM cur
),
vcur AS (SELECT * EXCLUDE (custom), custom AS raw_custom, CASE WHEN is_valid THEN custom END AS custom FROM vflag), v AS (SELECT dataset_id, id, update_time, CASE WHEN is_valid THEN CASE json_type(custom, '$."fits_models"') WHEN 'VARCHAR' THEN custom ->> '$."fits_models"' WHEN 'NULL' THEN NULL ELSE json_extract(custom, '$."fits_models"')::VARCHAR END END AS a, CASE WHEN is_valid THEN CASE json_type(custom, '$."fits_models_alt"') WHEN 'VARCHAR' THEN custom ->> '$."fits_models_alt"' WHEN 'NULL' THEN NULL ELSE json_extract(custom, '$."fits_models_alt"')::VARCHAR END END AS b
                   FROM vcur WHERE retailer_id = 1001)
SELECT dataset_id, id, update_time, a FROM v WHERE a = b
