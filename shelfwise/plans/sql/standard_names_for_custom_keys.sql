-- Items that a custom key shares with a standard attribute of any feed. JSON arrays give their scalars, objects nothing.
WITH cur AS (
  SELECT c.* FROM product_catalog c JOIN dataset_expirations e ON e.dataset_id = c.dataset_id JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
standard_cells AS (
  SELECT column_name, column_value FROM (WITH product_catalog AS (SELECT * REPLACE (NULL AS custom) FROM cur) SELECT * FROM {{attribute_cells}})
),
valid AS MATERIALIZED (
  SELECT DISTINCT retailer_id, dataset_id, custom FROM cur
  WHERE custom IS NOT NULL AND json_valid(custom) AND coalesce(try(json_type(custom)), '') = 'OBJECT'
    AND len(json_keys(custom)) = len(list_distinct(json_keys(custom)))
),
entries AS MATERIALIZED (SELECT retailer_id, dataset_id, j.key, j.type, j.value FROM valid, json_each(custom) j),
arrays AS MATERIALIZED (SELECT * FROM entries WHERE type = 'ARRAY'),
texts AS (
  SELECT retailer_id, dataset_id, key, CASE type WHEN 'VARCHAR' THEN value ->> '$' ELSE value::VARCHAR END AS v
  FROM entries WHERE type NOT IN ('ARRAY', 'OBJECT', 'NULL')
  UNION ALL
  SELECT retailer_id, dataset_id, a.key, CASE j.type WHEN 'VARCHAR' THEN j.value ->> '$' ELSE j.value::VARCHAR END
  FROM arrays a, json_each(a.value) j WHERE j.type NOT IN ('ARRAY', 'OBJECT', 'NULL')
),
keys AS (
  SELECT DISTINCT * FROM (SELECT retailer_id, dataset_id, key, lower(trim(unnest(string_split(v, ',')), ' ')) AS item FROM texts) WHERE item <> ''
),
standard AS (
  SELECT DISTINCT * FROM (SELECT column_name AS name, lower(trim(unnest(string_split(column_value, ',')), ' ')) AS item FROM standard_cells) WHERE item <> ''
)
SELECT k.retailer_id, k.dataset_id, k.key, s.name, any_value(n.n), count(*), any_value(m.n)
FROM keys k JOIN standard s USING (item)
JOIN (SELECT retailer_id, dataset_id, key, count(*) AS n FROM keys GROUP BY ALL) n ON n.retailer_id = k.retailer_id AND n.dataset_id = k.dataset_id AND n.key = k.key
JOIN (SELECT name, count(*) AS n FROM standard GROUP BY ALL) m ON m.name = s.name
GROUP BY ALL
