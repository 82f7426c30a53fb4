-- Cells that break a rule, by product and value, for retailers with an active account.
WITH cells AS (
  SELECT *, upper(column_name) = 'PRODUCT_TYPE' AS p, length(column_value) - length(replace(column_value, '"', '')) AS q,
         contains(column_value, ',') AS comma
  FROM {{attribute_cells}} WHERE retailer_id IN (SELECT retailer_id FROM retailer_accounts WHERE archived = false)
),
declared AS (SELECT retailer_id, dataset_id, upper(column_name) AS name, min_by(column_type, column_name) AS column_type
             FROM (SELECT * FROM {{dedupe_schema}} t(retailer_id, dataset_id, column_name, column_type)) GROUP BY ALL),
typed AS (
  SELECT c.*, d.column_type, p AND (q % 2 = 1 OR (comma AND q = 0)) AS high,
         NOT p AND comma AND coalesce(upper(d.column_type) <> 'MULTI_STRING', false) AS medium
  FROM cells c LEFT JOIN declared d ON c.retailer_id = d.retailer_id AND c.dataset_id = d.dataset_id AND upper(c.column_name) = d.name
)
SELECT retailer_id, dataset_id, product_id, column_name, column_value, column_type, CASE WHEN high THEN 'HIGH' ELSE 'MEDIUM' END,
       CASE WHEN high THEN 'product_type appears under-escaped for CSV parsing'
            ELSE 'field contains comma-separated values but schema type is not MULTI_STRING' END, count(*)
FROM typed WHERE high OR medium GROUP BY ALL
