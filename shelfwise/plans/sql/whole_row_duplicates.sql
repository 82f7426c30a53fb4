-- Rows, distinct rows and repeats per dataset.
WITH per_row AS (SELECT *, count(*) AS n FROM product_catalog GROUP BY ALL)
SELECT retailer_id, dataset_id, sum(n)::BIGINT, count(*)::BIGINT, (sum(n) - count(*))::BIGINT
FROM per_row GROUP BY retailer_id, dataset_id
