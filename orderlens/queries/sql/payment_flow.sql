-- uses: known_payments
SELECT approval_month AS month, sum(payment_value)::DOUBLE AS payment_flow FROM known_payments GROUP BY ALL
