-- First 1000 distinct current rows of retailer 1001, dataset 9002, with a comma in product_type.
WITH cur AS (
  SELECT c.*, e.cutoff_time FROM product_catalog c
  JOIN dataset_expirations e ON e.dataset_id = c.dataset_id
  JOIN dataset_info i ON i.dataset_id = c.dataset_id
  WHERE c.update_time >= e.cutoff_time AND i.archive_time IS NULL
)
SELECT * FROM (SELECT DISTINCT COLUMNS(* EXCLUDE (cutoff_time)) FROM cur
               WHERE retailer_id = 1001 AND dataset_id = 9002 AND contains(product_type, ',')
                 AND retailer_id IN (SELECT retailer_id FROM retailer_accounts WHERE archived = false))
ORDER BY item_group_id NULLS FIRST, id NULLS FIRST, retailer_id NULLS FIRST, dataset_id NULLS FIRST, title NULLS FIRST, description NULLS FIRST, link NULLS FIRST, image_link NULLS FIRST, additional_image_link NULLS FIRST, mobile_link NULLS FIRST, product_type NULLS FIRST, price NULLS FIRST, sale_price NULLS FIRST, sale_price_effective_date_begin NULLS FIRST, sale_price_effective_date_end NULLS FIRST, availability NULLS FIRST, availability_date NULLS FIRST, expiration_date NULLS FIRST, brand NULLS FIRST, mpn NULLS FIRST, color NULLS FIRST, size NULLS FIRST, size_type NULLS FIRST, gender NULLS FIRST, age_group NULLS FIRST, material NULLS FIRST, pattern NULLS FIRST, condition NULLS FIRST, adult NULLS FIRST, is_bundle NULLS FIRST, multipack NULLS FIRST, energy_efficiency_class NULLS FIRST, loyalty_points NULLS FIRST, promotion_id NULLS FIRST, shipping NULLS FIRST, shipping_label NULLS FIRST, shipping_weight NULLS FIRST, shipping_length NULLS FIRST, shipping_width NULLS FIRST, shipping_height NULLS FIRST, tax NULLS FIRST, update_time NULLS FIRST, custom NULLS FIRST
LIMIT 1000
