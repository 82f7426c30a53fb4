-- Share of current rows with a non-blank value per attribute name.
WITH cur AS (
  SELECT c.*, e.cutoff_time, row_number() OVER () AS rid FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
std AS (
  SELECT retailer_id, dataset_id, product_id, rid, upper(column_name) AS column_name,
         nullif(column_value, '<<NULL>>') AS column_value
  FROM (UNPIVOT (SELECT retailer_id, dataset_id, id AS product_id, rid,
                        coalesce(COLUMNS(* EXCLUDE (retailer_id, dataset_id, update_time, custom, cutoff_time, rid))::VARCHAR,
                                 '<<NULL>>')
                 FROM cur)
        ON COLUMNS(* EXCLUDE (retailer_id, dataset_id, product_id, rid))
        INTO NAME column_name VALUE column_value)
),
valid AS (
  SELECT * FROM cur
  WHERE custom IS NOT NULL AND json_valid(custom)
    AND coalesce(try(json_type(custom)), '') = 'OBJECT'
    AND len(json_keys(custom)) = len(list_distinct(json_keys(custom)))
),
cust AS (
  SELECT v.retailer_id, v.dataset_id, v.id AS product_id, v.rid, j.key AS column_name,
         CASE j.type WHEN 'VARCHAR' THEN j.value ->> '$' WHEN 'NULL' THEN NULL ELSE j.value::VARCHAR END AS column_value
  FROM valid v, json_each(v.custom) j
),
raw_cells AS (SELECT * FROM std UNION ALL SELECT * FROM cust),
cells AS (
  SELECT retailer_id, dataset_id, product_id, rid, column_name, column_value,
         CASE WHEN contains(column_value, ', and') THEN 'has-comma-space-and'
              WHEN contains(column_value, ', ') THEN 'has-comma-space'
              WHEN contains(column_value, ',') THEN 'has-comma'
              ELSE 'no-comma' END AS type_guess,
         length(column_value)::BIGINT AS value_len
  FROM raw_cells
  WHERE column_value IS NOT NULL AND trim(column_value, ' ') <> ''
),
totals AS (SELECT retailer_id, dataset_id, count(*)::BIGINT AS n FROM cur GROUP BY ALL),
filled AS (SELECT retailer_id, dataset_id, column_name, count(DISTINCT rid)::BIGINT AS n FROM cells GROUP BY ALL)
SELECT f.retailer_id, f.dataset_id, f.column_name, t.n, f.n, f.n / t.n
FROM filled f JOIN totals t ON t.retailer_id = f.retailer_id AND t.dataset_id = f.dataset_id
