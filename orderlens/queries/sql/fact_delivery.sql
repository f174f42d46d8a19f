-- uses: placed_orders
SELECT order_id, buyer AS customer_key, status AS order_status,
       strftime(purchased, '%Y%m%d')::INTEGER AS purchase_date_key,
       strftime(shipped, '%Y%m%d')::INTEGER AS carrier_date_key,
       strftime(delivered, '%Y%m%d')::INTEGER AS delivered_date_key,
       purchased AS order_purchase_timestamp, approved AS order_approved_at,
       shipped AS order_delivered_carrier_date, delivered AS order_delivered_customer_date,
       promised AS order_estimated_delivery_ts, promised::DATE AS order_estimated_delivery_date,
       epoch(approved - purchased) / 86400 AS days_purchase_to_approve,
       epoch(shipped - approved) / 86400 AS days_approve_to_carrier,
       epoch(delivered - shipped) / 86400 AS days_carrier_to_delivered,
       epoch(delivered - purchased) / 86400 AS days_purchase_to_delivered,
       epoch(delivered - promised) / 86400 AS days_actual_vs_estimated,
       (delivered <= promised)::INTEGER AS is_on_time,
       (order_id NOT IN (SELECT order_id FROM raw_payments))::INTEGER AS is_payment_missing,
       (is_invalid IS FALSE)::INTEGER AS is_valid_order
FROM placed_orders
