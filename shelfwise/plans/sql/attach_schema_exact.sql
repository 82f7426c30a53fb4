-- Distinct-value shapes of retailer 1001 with the exact-case named schema.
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
std AS (
  SELECT retailer_id, dataset_id, product_id, column_name, column_value AS value_text,
         to_json(column_value)::VARCHAR AS value_json
  FROM (UNPIVOT (SELECT retailer_id, dataset_id, id AS product_id,
                        COLUMNS(lambda c: c IN ('product_type', 'adult', 'age_group', 'availability', 'brand', 'color',
                          'condition', 'energy_efficiency_class', 'expiration_date', 'gender', 'is_bundle',
                          'loyalty_points', 'material', 'mobile_link', 'mpn', 'multipack', 'pattern', 'promotion_id',
                          'sale_price', 'sale_price_effective_date_begin', 'sale_price_effective_date_end', 'shipping',
                          'shipping_height', 'shipping_label', 'shipping_length', 'shipping_width', 'shipping_weight',
                          'size', 'size_type', 'tax'))::VARCHAR
                 FROM cur)
        ON COLUMNS(* EXCLUDE (retailer_id, dataset_id, product_id))
        INTO NAME column_name VALUE column_value)
),
cust AS (
  SELECT v.retailer_id, v.dataset_id, v.id AS product_id, j.key AS column_name,
         CASE j.type WHEN 'VARCHAR' THEN j.value ->> '$' WHEN 'NULL' THEN NULL ELSE j.value::VARCHAR END AS value_text,
         j.value::VARCHAR AS value_json
  FROM valid v, json_each(v.custom) j
),
acells AS (SELECT * FROM std UNION ALL SELECT * FROM cust),
names AS (SELECT DISTINCT retailer_id, retailer_name FROM retailer_accounts WHERE archived = false),
groups AS (SELECT DISTINCT retailer_id, dataset_id, column_name, value_json, value_text FROM acells
           WHERE value_json IS NOT NULL AND retailer_id = 1001 AND retailer_id IN (SELECT retailer_id FROM names)),
shapes AS (SELECT retailer_id, dataset_id, column_name, CASE WHEN contains(value_text, ', and') THEN 'has-comma-space-and'
              WHEN contains(value_text, ', ') THEN 'has-comma-space'
              WHEN contains(value_text, ',') THEN 'has-comma'
              ELSE 'no-comma' END AS type_guess, count(*)::BIGINT AS k
           FROM groups GROUP BY ALL)
SELECT s.retailer_id, s.dataset_id, d.dataset_name, s.column_name, d.column_type, s.type_guess, s.k
FROM shapes s LEFT JOIN named_dataset_columns d ON d.retailer_id = s.retailer_id AND d.dataset_id = s.dataset_id
                                  AND d.column_name = s.column_name
