-- uses: known_payments
SELECT strftime(approved, '%Y%m%d')::INTEGER AS date_key, approved::DATE AS full_date,
       count(DISTINCT order_id) AS paid_order_cnt, count(*) AS payment_cnt,
       ifnull(sum(payment_value), 0)::DOUBLE AS payment_flow,
       ifnull(sum(payment_value) FILTER (NOT is_invalid), 0)::DOUBLE AS platform_income,
       ifnull(sum(payment_value) FILTER (is_invalid), 0)::DOUBLE AS invalid_payment
FROM known_payments GROUP BY ALL
