-- Values with commas whose items all occur in other values of the attribute. Custom values that are or contain an object don't count.
WITH vals AS MATERIALIZED (
  SELECT retailer_id, dataset_id, column_name, column_value AS v, count(*) AS n_cells FROM {{plain_cells}} GROUP BY ALL
),
items AS MATERIALIZED (
  SELECT DISTINCT retailer_id, dataset_id, column_name, v, item
  FROM (SELECT *, trim(regexp_replace(trim(unnest(string_split(v, ',')), ' '), '^and ', ''), ' ') AS item FROM vals) WHERE item <> ''
),
known AS (SELECT retailer_id, dataset_id, column_name, item, count(*) > 1 AS known FROM items GROUP BY ALL),
lists AS (SELECT retailer_id, dataset_id, column_name, v, bool_and(known) AS is_list
          FROM items JOIN known USING (retailer_id, dataset_id, column_name, item) GROUP BY ALL)
SELECT retailer_id, dataset_id, column_name, count(*), count(*) FILTER (is_list), sum(n_cells)::BIGINT,
       coalesce(sum(n_cells) FILTER (is_list), 0)::BIGINT
FROM vals LEFT JOIN lists USING (retailer_id, dataset_id, column_name, v) WHERE contains(v, ',') GROUP BY ALL
