-- uses: typed_geolocation
SELECT zip_code_prefix, avg(COLUMNS('geolocation_(lat|lng)')) AS '\1', min(COLUMNS('geolocation_(city|state)')) AS '\1'
FROM typed_geolocation GROUP BY zip_code_prefix
