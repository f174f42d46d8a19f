-- uses: known_payments
SELECT order_id, payment_sequential, strftime(approved, '%Y%m%d')::INTEGER AS date_key, buyer AS customer_key,
       payment_type, payment_installments, payment_value::DOUBLE AS payment_value, status AS order_status,
       (payment_type IS NOT DISTINCT FROM 'not_defined')::INTEGER AS is_not_defined_payment
FROM known_payments
