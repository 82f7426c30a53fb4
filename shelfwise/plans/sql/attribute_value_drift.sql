-- Values and comma shapes that occur only in 2025 or only from 2026 on.
WITH live AS (SELECT DISTINCT dataset_id FROM dataset_info WHERE archive_time IS NULL),
dataset_expirations AS (SELECT dataset_id, TIMESTAMP '2025-01-01' AS cutoff_time FROM live),
dataset_info AS (SELECT dataset_id, NULL::TIMESTAMP AS archive_time FROM live),
all_rows AS (SELECT * FROM product_catalog),
side AS (
  SELECT 'before' AS side, * FROM (WITH product_catalog AS (SELECT * FROM all_rows WHERE update_time < TIMESTAMP '2026-01-01') SELECT * FROM {{attribute_cells}})
  UNION ALL
  SELECT 'after', * FROM (WITH product_catalog AS (SELECT * FROM all_rows WHERE update_time >= TIMESTAMP '2026-01-01') SELECT * FROM {{attribute_cells}})
),
items AS (
  SELECT retailer_id, dataset_id, column_name, 'value' AS kind, column_value AS item, side FROM side
  UNION ALL SELECT retailer_id, dataset_id, column_name, 'shape', type_guess, side FROM side
)
SELECT retailer_id, dataset_id, column_name, kind, item, CASE min(side) WHEN 'before' THEN 'vanished' ELSE 'appeared' END, count(*)
FROM items GROUP BY ALL HAVING min(side) = max(side)
