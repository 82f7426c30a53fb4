-- Declared against observed type per attribute.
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
obs AS (
  SELECT retailer_id, dataset_id, column_name,
         CASE WHEN count(t) = 0 THEN 'null'
              WHEN count(t) = count(CASE WHEN lower(t) IN ('true', 'false') THEN 1 END) THEN 'boolean'
              WHEN count(t) = count(CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN 1 END) THEN 'number'
              WHEN count(CASE WHEN contains(t, ',') THEN 1 END) > 0 THEN 'csv'
              ELSE 'string' END AS observed_type
  FROM (SELECT *, CASE WHEN column_value IS NOT NULL AND trim(column_value, ' ') <> ''
                       THEN trim(column_value, ' ') END AS t FROM raw_cells)
  GROUP BY ALL
), dedup AS (
  SELECT retailer_id, dataset_id, column_name, column_type FROM (
    SELECT retailer_id, dataset_id, column_name, data_type AS column_type,
           row_number() OVER (PARTITION BY retailer_id, dataset_id, lower(column_name)
                              ORDER BY column_name COLLATE "binary" ASC NULLS LAST,
                                       data_type COLLATE "binary" ASC NULLS LAST) AS rn
    FROM dataset_columns) WHERE rn = 1
),
dedup_one AS (
  SELECT retailer_id, dataset_id, un, column_type AS declared_type FROM (
    SELECT *, upper(column_name) AS un,
           row_number() OVER (PARTITION BY retailer_id, dataset_id, upper(column_name)
                              ORDER BY column_name COLLATE "binary") AS rn FROM dedup) WHERE rn = 1
)
SELECT o.retailer_id, o.dataset_id, o.column_name, d.declared_type, o.observed_type,
       CASE WHEN d.declared_type IS NULL OR o.observed_type = 'null' THEN NULL
            WHEN (o.observed_type = 'csv' AND upper(d.declared_type) = 'MULTI_STRING')
                 OR upper(o.observed_type) = upper(d.declared_type) THEN false
            ELSE true END
FROM obs o LEFT JOIN dedup_one d ON d.retailer_id = o.retailer_id AND d.dataset_id = o.dataset_id
                               AND d.un = upper(o.column_name)
