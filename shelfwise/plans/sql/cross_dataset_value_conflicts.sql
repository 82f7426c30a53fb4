-- Shared products of two datasets by attribute, and those whose newest rows have no value in common.
WITH newest AS (
  SELECT retailer_id, dataset_id, id, max(update_time) AS update_time FROM {{current_catalog}} GROUP BY ALL
),
product_catalog AS (SELECT c.* FROM product_catalog c SEMI JOIN newest n USING (retailer_id, dataset_id, id, update_time)),
cells AS (SELECT DISTINCT retailer_id, dataset_id, product_id, column_name, column_value FROM {{attribute_cells}}),
vals AS (SELECT retailer_id, dataset_id, product_id, column_name, list(column_value) AS vals FROM cells GROUP BY ALL)
SELECT a.retailer_id, a.dataset_id, b.dataset_id, a.column_name, count(*), count(*) FILTER (NOT list_has_any(a.vals, b.vals))
FROM vals a JOIN vals b ON a.retailer_id = b.retailer_id AND a.product_id = b.product_id AND a.column_name = b.column_name
 AND a.dataset_id < b.dataset_id
GROUP BY ALL
