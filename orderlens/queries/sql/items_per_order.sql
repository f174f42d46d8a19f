SELECT n AS items_per_order, count(DISTINCT order_id) AS order_cnt
FROM (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS n FROM raw_order_items) GROUP BY n
