SELECT count(*) AS unpaid_orders_with_items
FROM (SELECT order_id FROM raw_order_items EXCEPT SELECT order_id FROM raw_payments)
