-- uses: row_counts
SELECT *, row_cnt = distinct_keys AS is_unique
FROM row_counts JOIN (VALUES
    ('raw_orders', (SELECT count(DISTINCT order_id) FROM raw_orders)),
    ('raw_order_items', (SELECT count(DISTINCT [order_id, order_item_id]) FROM raw_order_items)),
    ('raw_payments', (SELECT count(DISTINCT [order_id, payment_sequential]) FROM raw_payments)),
    ('raw_reviews', (SELECT count(DISTINCT review_id) FROM raw_reviews)),
    ('raw_customers', (SELECT count(DISTINCT customer_id) FROM raw_customers)),
    ('raw_products', (SELECT count(DISTINCT product_id) FROM raw_products)),
    ('raw_sellers', (SELECT count(DISTINCT seller_id) FROM raw_sellers))
) keys (table_name, distinct_keys) USING (table_name)
