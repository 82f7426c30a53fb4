-- Names declared twice or more per dataset ignoring case, with their distinct types.
SELECT retailer_id, dataset_id, lower(column_name), count(*)::BIGINT,
       count(DISTINCT upper(data_type))::BIGINT,
       coalesce(list_sort(list(DISTINCT upper(data_type)) FILTER (WHERE data_type IS NOT NULL)), [])
FROM dataset_columns GROUP BY retailer_id, dataset_id, lower(column_name) HAVING count(*) >= 2
