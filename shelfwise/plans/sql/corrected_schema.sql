-- One proposed type per upper-cased attribute name of cells or declarations.
WITH declared AS (SELECT retailer_id, dataset_id, upper(column_name) AS name, min_by(column_type, column_name) AS declared_type
                  FROM (SELECT * FROM {{dedupe_schema}} t(retailer_id, dataset_id, column_name, column_type))
                  WHERE column_name IS NOT NULL GROUP BY ALL),
seen AS (SELECT retailer_id, dataset_id, upper(column_name) AS name, count(*) AS cells, count(*) FILTER (contains(column_value, ',')) AS commas
         FROM {{attribute_cells}} GROUP BY ALL),
joined AS (SELECT retailer_id, dataset_id, name, declared_type, coalesce(cells, 0) AS cells, coalesce(commas, 0) AS commas
           FROM declared FULL JOIN seen USING (retailer_id, dataset_id, name)),
proposed AS (
  SELECT *, CASE WHEN name = 'PRODUCT_TYPE' OR commas > 0 THEN 'MULTI_STRING'
                 WHEN cells > 0 AND upper(declared_type) = 'MULTI_STRING' THEN 'STRING'
                 ELSE coalesce(declared_type, 'UNKNOWN') END AS proposed_type
  FROM joined
)
SELECT retailer_id, dataset_id, name, declared_type, proposed_type, upper(proposed_type) <> upper(coalesce(declared_type, 'UNKNOWN')), cells, commas
FROM proposed
