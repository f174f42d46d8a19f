-- uses: source_cells
WITH cells AS (
    SELECT table_name, column_name, value FROM source_cells
    UNION ALL SELECT 'seller_moves', 'effective_date', effective_date FROM seller_moves
    UNION ALL SELECT 'order_updates', name, value FROM (UNPIVOT order_updates ON COLUMNS('^order_'))
)
SELECT table_name, column_name, value AS raw_value, count(*) AS row_cnt
FROM cells
WHERE trim(value, ' ') <> '' AND CASE
    WHEN column_name = 'effective_date'
        THEN try_cast(regexp_extract(value, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
    WHEN regexp_matches(column_name, '_(timestamp|at|date)$')
        THEN try_cast(regexp_extract(value, '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1)
               AS TIMESTAMP) IS NULL
    WHEN regexp_matches(column_name, '_(item_id|sequential|installments|score|prefix|qty)$')
        THEN try_cast(regexp_extract(value, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL
    WHEN regexp_matches(column_name, '^price$|_(value|g|cm|lat|lng)$')
        THEN try_cast(regexp_extract(value, '^ *([-+.\deE]+) *$', 1) AS DOUBLE) IS NULL
    END
GROUP BY ALL
