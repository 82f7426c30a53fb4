-- Distinct ids per dataset that break as numbers.
WITH ids AS (SELECT DISTINCT retailer_id, dataset_id, id FROM product_catalog)
SELECT retailer_id, dataset_id, count(*)::BIGINT,
       sum(CASE WHEN regexp_full_match(id, '0[0-9]+') THEN 1 ELSE 0 END)::BIGINT,
       sum(CASE WHEN regexp_matches(id, '[^0-9]') THEN 1 ELSE 0 END)::BIGINT,
       sum(CASE WHEN regexp_full_match(id, '[0-9]{16,}') THEN 1 ELSE 0 END)::BIGINT
FROM ids GROUP BY ALL
