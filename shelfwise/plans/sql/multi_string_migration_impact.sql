-- Values that match other products as whole values than as list items, for attributes that become lists.
WITH moving AS (
  SELECT retailer_id, dataset_id, name FROM {{corrected_schema}} t(retailer_id, dataset_id, name, declared_type, proposed_type, changed, cells, commas)
  WHERE changed AND proposed_type = 'MULTI_STRING'
),
moved AS MATERIALIZED (
  SELECT DISTINCT c.retailer_id, c.dataset_id, column_name, product_id, column_value AS v
  FROM {{plain_cells}} c JOIN moving m ON m.retailer_id = c.retailer_id AND m.dataset_id = c.dataset_id AND m.name = upper(column_name)
),
items AS (
  SELECT DISTINCT * FROM (SELECT retailer_id, dataset_id, column_name, product_id, trim(unnest(string_split(v, ',')), ' ') AS v FROM moved) WHERE v <> ''
),
both_sides AS (
  SELECT retailer_id, dataset_id, column_name, v, product_id, m.product_id IS NOT NULL AS now, i.product_id IS NOT NULL AS after
  FROM moved m FULL JOIN items i USING (retailer_id, dataset_id, column_name, v, product_id)
)
SELECT retailer_id, dataset_id, column_name, v, count(*) FILTER (now), count(*) FILTER (after)
FROM both_sides GROUP BY ALL HAVING bool_or(now <> after)
