-- uses: fact_payment, fact_review, fact_delivery
UNPIVOT (
    FROM (SELECT count(*) FILTER (is_on_time = 0) AS late_orders, count(*) FILTER (is_on_time = 1) AS on_time_orders,
                 count(*) - count(is_on_time) AS on_time_unknown,
                 count(*) FILTER (is_on_time IS NULL AND order_status = 'delivered') AS delivered_unknown,
                 count(*) FILTER (is_payment_missing = 1) AS payment_missing
          FROM fact_delivery)
    POSITIONAL JOIN (SELECT count(*) FILTER (payment_type = 'not_defined') AS undefined_payments FROM fact_payment)
    POSITIONAL JOIN (
        SELECT count(*) FILTER (is_review_id_reused = 1) AS reused_review_rows,
               count(*) - count(DISTINCT review_id) AS surplus_review_rows
        FROM fact_review)
) ON COLUMNS(*) INTO NAME check_name VALUE actual
