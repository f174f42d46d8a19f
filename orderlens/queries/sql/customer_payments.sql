-- uses: known_payments
SELECT buyer AS customer_key, count(DISTINCT order_id) AS paid_order_cnt, sum(payment_value)::DOUBLE AS total_paid
FROM known_payments GROUP BY ALL
