-- uses: sold_items, dim_geolocation
SELECT ifnull(g.state, 'unknown') AS state, ifnull(g.city, 'unknown') AS city, count(DISTINCT order_id) AS order_cnt,
       count(*) AS item_cnt, ifnull(sum(sale), 0)::DOUBLE AS gmv, round(round(gmv * 100) / order_cnt) / 100 AS aov
FROM sold_items LEFT JOIN dim_geolocation g ON zip = zip_code_prefix
WHERE status = 'delivered' GROUP BY 1, 2
