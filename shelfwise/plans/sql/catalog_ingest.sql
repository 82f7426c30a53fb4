-- Catalog rows whose custom is not one JSON object with distinct keys, with the reason.
SELECT retailer_id, dataset_id, id, update_time, custom,
       CASE WHEN NOT json_valid(custom) THEN 'not_json'
            WHEN coalesce(try(json_type(custom)), '') <> 'OBJECT' THEN 'not_object'
            ELSE 'duplicate_key' END AS reason
FROM product_catalog
WHERE custom IS NOT NULL AND NOT coalesce(json_valid(custom) AND coalesce(try(json_type(custom)), '') = 'OBJECT'
                 AND try(len(json_keys(custom)) = len(list_distinct(json_keys(custom)))), false)
