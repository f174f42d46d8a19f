-- Every value of the nine daily tables, nulls included.
SELECT table_name, unnest(json_keys(row)) AS column_name, unnest(row ->> '$.*') AS value,
       unnest(range(1, len(json_keys(row)) + 1))::INTEGER AS position
FROM (
    SELECT 'raw_orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_payments', to_json(t) FROM raw_payments t
    UNION ALL SELECT 'raw_reviews', to_json(t) FROM raw_reviews t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'raw_geolocation', to_json(t) FROM raw_geolocation t
    UNION ALL SELECT 'raw_category_translation', to_json(t) FROM raw_category_translation t
) sources (table_name, row)
