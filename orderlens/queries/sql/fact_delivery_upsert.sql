-- uses: updated_orders
SELECT order_id, customer_unique_id AS customer_key, order_status,
       strftime(times[1], '%Y%m%d')::INTEGER AS purchase_date_key,
       strftime(times[3], '%Y%m%d')::INTEGER AS carrier_date_key,
       strftime(times[4], '%Y%m%d')::INTEGER AS delivered_date_key,
       COLUMNS('^order_(purchase|approved|delivered)'),
       times[5] AS order_estimated_delivery_ts, times[5]::DATE AS order_estimated_delivery_date,
       epoch(times[2] - times[1]) / 86400 AS days_purchase_to_approve,
       epoch(times[3] - times[2]) / 86400 AS days_approve_to_carrier,
       epoch(times[4] - times[3]) / 86400 AS days_carrier_to_delivered,
       epoch(times[4] - times[1]) / 86400 AS days_purchase_to_delivered,
       epoch(times[4] - times[5]) / 86400 AS days_actual_vs_estimated,
       (times[4] <= times[5])::INTEGER AS is_on_time,
       (order_id NOT IN (SELECT order_id FROM raw_payments))::INTEGER AS is_payment_missing,
       (order_status IN ('canceled', 'unavailable') IS FALSE)::INTEGER AS is_valid_order,
       update_id AS last_update_id
FROM (SELECT *, [*COLUMNS('^order_.*_(timestamp|at|date)$')] AS times FROM updated_orders)
JOIN raw_customers USING (customer_id)
