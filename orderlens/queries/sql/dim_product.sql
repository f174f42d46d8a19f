SELECT product_id, product_category_name,
       if(regexp_matches(product_category_name, '[^ ]'), ifnull(t.product_category_name_english, 'unknown'),
          'uncategorized') AS product_category_name_english,
       try_cast(regexp_extract(COLUMNS('_(g|cm)$'), '^ *([-+.\deE]+) *$', 1) AS DOUBLE),
       try_cast(regexp_extract(product_photos_qty, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS product_photos_qty
FROM raw_products LEFT JOIN raw_category_translation t USING (product_category_name)
