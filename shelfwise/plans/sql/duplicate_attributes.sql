-- Pairs of attributes that hold the same value in a current row. Each row gets a number behind its id, which is taken off again.
WITH numbered AS (
  SELECT c.* REPLACE (c.id || chr(1) || row_number() OVER () AS id) FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
cells AS MATERIALIZED (
  SELECT retailer_id, dataset_id, product_id AS row_id, column_name,
         CASE WHEN column_name = 'ID' THEN split_part(column_value, chr(1), 1) ELSE column_value END AS v
  FROM (WITH product_catalog AS (SELECT * FROM numbered),
             dataset_expirations AS (SELECT DISTINCT dataset_id, TIMESTAMP '0001-01-01' AS cutoff_time FROM numbered),
             dataset_info AS (SELECT DISTINCT dataset_id, NULL::TIMESTAMP AS archive_time FROM numbered)
        SELECT * FROM {{attribute_cells}})
),
names AS MATERIALIZED (SELECT DISTINCT retailer_id, dataset_id, row_id, column_name FROM cells WHERE trim(v, ' ') <> ''),
counts AS (SELECT retailer_id, dataset_id, column_name, count(*) AS n FROM names GROUP BY ALL),
equal AS (
  SELECT retailer_id, dataset_id, a, b, count(*) AS n_equal
  FROM (SELECT DISTINCT x.retailer_id, x.dataset_id, x.row_id, x.column_name AS a, y.column_name AS b
        FROM cells x JOIN cells y ON x.row_id = y.row_id AND x.dataset_id = y.dataset_id AND x.v = y.v AND x.column_name < y.column_name)
  GROUP BY ALL
),
both_filled AS (
  SELECT e.retailer_id, e.dataset_id, a, b, count(*) AS n_both
  FROM equal e JOIN names x ON x.retailer_id = e.retailer_id AND x.dataset_id = e.dataset_id AND x.column_name = a
  JOIN names y ON y.row_id = x.row_id AND y.dataset_id = x.dataset_id AND y.column_name = b
  GROUP BY ALL
)
SELECT e.retailer_id, e.dataset_id, e.a, e.b, n_equal, n_both, na.n, nb.n
FROM equal e JOIN both_filled USING (retailer_id, dataset_id, a, b)
JOIN counts na ON na.retailer_id = e.retailer_id AND na.dataset_id = e.dataset_id AND na.column_name = e.a
JOIN counts nb ON nb.retailer_id = e.retailer_id AND nb.dataset_id = e.dataset_id AND nb.column_name = e.b
