SELECT * REPLACE (
    try_cast(regexp_extract(customer_zip_code_prefix, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS customer_zip_code_prefix)
FROM raw_customers
