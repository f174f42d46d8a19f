SELECT order_id, try_cast(regexp_extract(order_item_id, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS order_item_id,
       product_id, seller_id,
       try_cast(regexp_extract(COLUMNS(['price', 'freight_value']), '^ *([-+.\deE]+) *$', 1) AS DECIMAL(18, 2))
FROM raw_order_items
