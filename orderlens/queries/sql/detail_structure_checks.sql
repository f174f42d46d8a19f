-- uses: fact_order_item, fact_payment, fact_review, fact_delivery, dim_seller, dim_date
FROM (VALUES
    ('dup_item_keys', (SELECT count(*) FILTER (n > 1)
                       FROM (SELECT count(*) AS n FROM fact_order_item GROUP BY order_id, order_item_id))),
    ('dup_payment_keys', (SELECT count(*) FILTER (n > 1)
                          FROM (SELECT count(*) AS n FROM fact_payment GROUP BY order_id, payment_sequential))),
    ('dup_delivery_keys', (SELECT count(*) FILTER (n > 1)
                           FROM (SELECT count(*) AS n FROM fact_delivery GROUP BY order_id))),
    ('null_item_date_key', (SELECT count(*) - count(date_key) FROM fact_order_item)),
    ('null_item_customer_key', (SELECT count(*) - count(customer_key) FROM fact_order_item)),
    ('null_item_seller_key', (SELECT count(*) - count(seller_key) FROM fact_order_item)),
    ('null_review_date_key', (SELECT count(*) - count(date_key) FROM fact_review)),
    ('null_delivery_customer_key', (SELECT count(*) - count(customer_key) FROM fact_delivery)),
    ('seller_versions', (SELECT count(*) FROM dim_seller)),
    ('seller_current', (SELECT count(*) FILTER (is_current) FROM dim_seller)),
    ('seller_ids', (SELECT count(DISTINCT seller_id) FROM dim_seller)),
    ('calendar_first', (SELECT min(date_key) FROM dim_date)),
    ('calendar_last', (SELECT max(date_key) FROM dim_date))
) checks (check_name, actual)
