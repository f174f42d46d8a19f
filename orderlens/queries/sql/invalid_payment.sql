-- uses: known_payments
SELECT approval_month AS month, (sum(payment_value) FILTER (is_invalid))::DOUBLE AS invalid_payment
FROM known_payments GROUP BY ALL
