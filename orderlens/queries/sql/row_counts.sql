SELECT 'raw_orders' AS table_name, count(*) AS row_cnt FROM raw_orders
UNION ALL FROM raw_order_items SELECT 'raw_order_items', count(*)
UNION ALL FROM raw_payments SELECT 'raw_payments', count(*)
UNION ALL FROM raw_reviews SELECT 'raw_reviews', count(*)
UNION ALL FROM raw_customers SELECT 'raw_customers', count(*)
UNION ALL FROM raw_products SELECT 'raw_products', count(*)
UNION ALL FROM raw_sellers SELECT 'raw_sellers', count(*)
UNION ALL FROM raw_geolocation SELECT 'raw_geolocation', count(*)
UNION ALL FROM raw_category_translation SELECT 'raw_category_translation', count(*)
