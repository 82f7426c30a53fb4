-- Attribute cells without custom values that are or contain a JSON object.
WITH valid AS MATERIALIZED (
  SELECT DISTINCT custom AS raw FROM product_catalog
  WHERE custom IS NOT NULL AND json_valid(custom) AND coalesce(try(json_type(custom)), '') = 'OBJECT'
    AND len(json_keys(custom)) = len(list_distinct(json_keys(custom)))
),
cleaned AS MATERIALIZED (
  SELECT raw, '{' || string_agg(to_json(j.key) || ':' || j.value::VARCHAR, ',') || '}' AS plain
  FROM valid, json_each(raw) j
  WHERE NOT (j.type IN ('OBJECT', 'ARRAY') AND contains(regexp_replace(j.value::VARCHAR, '"([^"\\]|\\.)*"', '', 'g'), '{'))
  GROUP BY raw
),
all_rows AS (SELECT * REPLACE (plain AS custom) FROM (SELECT c.*, plain FROM product_catalog c LEFT JOIN cleaned ON c.custom = raw))
SELECT * FROM (WITH product_catalog AS (SELECT * EXCLUDE (plain) FROM all_rows) SELECT * FROM {{attribute_cells}})
