SELECT order_status, count(*) AS order_cnt, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct
FROM raw_orders ANTI JOIN raw_order_items USING (order_id) GROUP BY order_status
