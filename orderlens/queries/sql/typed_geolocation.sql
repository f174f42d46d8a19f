SELECT try_cast(regexp_extract(geolocation_zip_code_prefix, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS zip_code_prefix,
       try_cast(regexp_extract(COLUMNS('_(lat|lng)$'), '^ *([-+.\deE]+) *$', 1) AS DOUBLE),
       geolocation_city, geolocation_state
FROM raw_geolocation
