WITH moves AS (
    SELECT *, try_cast(regexp_extract(effective_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS since FROM seller_moves
), versions AS (
    SELECT seller_id, seller_city, seller_state, DATE '2016-09-01' AS since FROM raw_sellers
    UNION ALL
    SELECT seller_id, seller_city, seller_state, since FROM moves SEMI JOIN raw_sellers USING (seller_id)
    WHERE since > DATE '2016-09-01'
    QUALIFY row_number() OVER (PARTITION BY seller_id, since ORDER BY move_id DESC) = 1
)
SELECT (row_number() OVER (ORDER BY since, seller_id))::INTEGER AS seller_key, * RENAME (since AS effective_start_date),
       lead(since) OVER (PARTITION BY seller_id ORDER BY since) AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM versions
