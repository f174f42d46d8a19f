SELECT order_status, count(*) AS order_cnt, round(10000 * order_cnt / (SELECT count(*) FROM raw_orders)) / 100 AS pct
FROM raw_orders GROUP BY order_status
