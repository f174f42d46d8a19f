-- uses: sold_items
SELECT order_id, status AS order_status, price::DOUBLE AS item_price, freight_value::DOUBLE AS freight_value
FROM sold_items
