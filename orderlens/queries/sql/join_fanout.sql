-- uses: typed_geolocation
SELECT ifnull(sum(n), 0)::BIGINT AS row_cnt, count(*) AS distinct_keys,
       round(100 * sum(n) / count(*)) / 100 AS mean_rows, max(n) AS max_rows
FROM (SELECT count(*) AS n FROM typed_geolocation WHERE zip_code_prefix NOTNULL GROUP BY zip_code_prefix)
