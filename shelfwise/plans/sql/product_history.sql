-- Spells of successive versions that hold a value. Each row's time goes behind its id, which is taken apart again.
WITH all_rows AS (SELECT * FROM product_catalog WHERE update_time IS NOT NULL),
cells AS (
  SELECT DISTINCT retailer_id, dataset_id, split_part(product_id, chr(1), 1) AS id, split_part(product_id, chr(1), 2)::TIMESTAMP AS t, column_name,
         CASE WHEN column_name = 'ID' THEN split_part(column_value, chr(1), 1) ELSE column_value END AS v
  FROM (WITH product_catalog AS (SELECT * REPLACE (id || chr(1) || update_time AS id) FROM all_rows),
             dataset_expirations AS (SELECT DISTINCT dataset_id, TIMESTAMP '0001-01-01' AS cutoff_time FROM all_rows),
             dataset_info AS (SELECT DISTINCT dataset_id, NULL::TIMESTAMP AS archive_time FROM all_rows)
        SELECT * FROM {{attribute_cells}})
),
versions AS (
  SELECT *, row_number() OVER w AS n, lead(t) OVER w AS next_t
  FROM (SELECT DISTINCT retailer_id, dataset_id, id, update_time AS t FROM all_rows) WINDOW w AS (PARTITION BY retailer_id, dataset_id, id ORDER BY t)
),
spells AS (
  SELECT *, n - row_number() OVER (PARTITION BY retailer_id, dataset_id, id, column_name, v ORDER BY n) AS spell
  FROM cells JOIN versions USING (retailer_id, dataset_id, id, t)
)
SELECT retailer_id, dataset_id, id, column_name, v, min(t),
       nullif(max(coalesce(next_t, TIMESTAMP '9999-01-01')), TIMESTAMP '9999-01-01'), count(*)
FROM spells WHERE trim(v, ' ') <> '' GROUP BY retailer_id, dataset_id, id, column_name, v, spell
