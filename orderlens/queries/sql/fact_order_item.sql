-- uses: sold_items, dim_seller
SELECT order_id, order_item_id, strftime(day, '%Y%m%d')::INTEGER AS date_key, buyer AS customer_key,
       product_id AS product_key, seller_key, zip AS geo_key, price::DOUBLE AS item_price,
       freight_value::DOUBLE AS freight_value, 1 AS quantity, status AS order_status,
       (is_invalid IS FALSE)::INTEGER AS is_valid_order
FROM sold_items i ASOF JOIN dim_seller s ON i.seller_id = s.seller_id AND day >= effective_start_date
