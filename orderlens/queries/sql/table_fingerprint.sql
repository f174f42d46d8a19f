-- uses: row_counts, key_uniqueness, typed_items, typed_payments
SELECT table_name, 'rows' AS measure, row_cnt::DOUBLE AS value FROM row_counts
UNION ALL SELECT table_name, 'distinct_keys', distinct_keys FROM key_uniqueness WHERE table_name <> 'raw_reviews'
UNION ALL SELECT 'raw_reviews', 'distinct_keys', count(DISTINCT [review_id, order_id]) FROM raw_reviews
UNION ALL SELECT 'raw_category_translation', 'distinct_keys', count(DISTINCT product_category_name)
          FROM raw_category_translation
UNION ALL SELECT 'raw_order_items', 'sum_price', sum(price) FROM typed_items
UNION ALL SELECT 'raw_order_items', 'sum_freight_value', sum(freight_value) FROM typed_items
UNION ALL SELECT 'raw_payments', 'sum_payment_value', sum(payment_value) FROM typed_payments
