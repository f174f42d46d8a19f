SELECT order_id, payment_type,
       try_cast(regexp_extract(COLUMNS('sequential|installments'), '^ *([+-]?\d+) *$', 1) AS INTEGER),
       try_cast(regexp_extract(payment_value, '^ *([-+.\deE]+) *$', 1) AS DECIMAL(18, 2)) AS payment_value
FROM raw_payments
