-- Distinct item groups, ids and colour values per dataset.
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
vcur AS (SELECT * EXCLUDE (custom), custom AS raw_custom, CASE WHEN is_valid THEN custom END AS custom FROM vflag)
SELECT retailer_id, dataset_id, count(DISTINCT item_group_id)::BIGINT, count(DISTINCT id)::BIGINT,
       count(DISTINCT CASE WHEN is_valid THEN CASE json_type(custom, '$."colour"') WHEN 'VARCHAR' THEN custom ->> '$."colour"' WHEN 'NULL' THEN NULL ELSE json_extract(custom, '$."colour"')::VARCHAR END END)::BIGINT
FROM vcur GROUP BY ALL
