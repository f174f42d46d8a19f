-- uses: known_payments
SELECT approval_month AS month, (sum(payment_value) FILTER (NOT is_invalid))::DOUBLE AS platform_income
FROM known_payments GROUP BY ALL
