SELECT product_id, row_number() OVER (ORDER BY product_id) AS surrogate_key FROM raw_products
