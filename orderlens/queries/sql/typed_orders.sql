SELECT order_id, customer_id, order_status,
       try_cast(regexp_extract(COLUMNS('^order_.*_(timestamp|at|date)$'),
                               '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
FROM raw_orders
