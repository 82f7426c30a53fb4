-- Rows, current rows and configuration state per dataset.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
),
r AS (SELECT retailer_id, dataset_id, count(*)::BIGINT AS n FROM product_catalog GROUP BY ALL),
c AS (SELECT retailer_id, dataset_id, count(*)::BIGINT AS n FROM cur GROUP BY ALL),
e AS (SELECT dataset_id, count(*)::BIGINT AS n, bool_or(cutoff_time IS NOT NULL) AS has FROM dataset_expirations GROUP BY ALL),
i AS (SELECT dataset_id, count(*)::BIGINT AS n, bool_or(archive_time IS NOT NULL) AS arch FROM dataset_info GROUP BY ALL)
SELECT r.retailer_id, r.dataset_id, r.n, coalesce(c.n, 0), coalesce(e.n, 0), coalesce(e.has, false),
       coalesce(i.n, 0), coalesce(i.arch, false)
FROM r LEFT JOIN c ON c.retailer_id = r.retailer_id AND c.dataset_id = r.dataset_id
LEFT JOIN e ON e.dataset_id = r.dataset_id LEFT JOIN i ON i.dataset_id = r.dataset_id
