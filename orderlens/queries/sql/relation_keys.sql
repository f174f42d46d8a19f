-- The join key of every row on both sides of five common joins.
-- uses: typed_customers, typed_geolocation
SELECT unnest(['orders_items', 'orders_payments', 'orders_reviews']) AS relation, 'left' AS side, order_id AS key
FROM raw_orders
UNION ALL SELECT 'orders_items', 'right', order_id FROM raw_order_items
UNION ALL SELECT 'orders_payments', 'right', order_id FROM raw_payments
UNION ALL SELECT 'orders_reviews', 'right', order_id FROM raw_reviews
UNION ALL SELECT 'orders_customers', 'left', customer_id FROM raw_orders
UNION ALL SELECT 'orders_customers', 'right', customer_id FROM raw_customers
UNION ALL SELECT 'customers_geolocation', 'left', customer_zip_code_prefix::VARCHAR FROM typed_customers
UNION ALL SELECT 'customers_geolocation', 'right', zip_code_prefix::VARCHAR FROM typed_geolocation
