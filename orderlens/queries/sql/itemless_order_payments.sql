-- uses: typed_payments
SELECT count(DISTINCT order_id) AS itemless_paid_orders, count(*) AS itemless_payments,
       sum(payment_value)::DOUBLE AS itemless_paid
FROM typed_payments SEMI JOIN raw_orders USING (order_id) ANTI JOIN raw_order_items USING (order_id)
