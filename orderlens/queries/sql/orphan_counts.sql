FROM (VALUES
    ('items_orders', (SELECT count(*) FROM raw_order_items ANTI JOIN raw_orders USING (order_id))),
    ('items_products', (SELECT count(*) FROM raw_order_items ANTI JOIN raw_products USING (product_id))),
    ('items_sellers', (SELECT count(*) FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id))),
    ('payments_orders', (SELECT count(*) FROM raw_payments ANTI JOIN raw_orders USING (order_id))),
    ('orders_customers', (SELECT count(*) FROM raw_orders ANTI JOIN raw_customers USING (customer_id))),
    ('products_translation', (SELECT count(product_category_name) - count(product_category_name_english)
                              FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)))
) orphans (relation, orphan_cnt)
