-- uses: typed_orders
SELECT min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days
FROM (SELECT order_purchase_timestamp::DATE AS day FROM typed_orders)
