-- Retailers with two or more distinct active names.
WITH names AS (SELECT DISTINCT retailer_id, retailer_name FROM retailer_accounts WHERE archived = false)
SELECT retailer_id, count(*)::BIGINT,
       coalesce(list_sort(list(retailer_name) FILTER (WHERE retailer_name IS NOT NULL)), [])
FROM names GROUP BY retailer_id HAVING count(*) >= 2
