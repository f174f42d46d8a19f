-- uses: sold_items, typed_reviews
WITH baskets AS (
    SELECT seller_id, order_id, buyer, is_invalid, delivered <= promised AS punctual, sum(sale) AS sale
    FROM sold_items GROUP BY ALL
), opinions AS (
    SELECT seller_id, count(*) AS n, round(10000 * sum(review_score) / count(review_score)) / 10000 AS score
    FROM baskets JOIN typed_reviews USING (order_id) GROUP BY ALL
)
SELECT seller_id, count(order_id) AS order_cnt, count(DISTINCT buyer) AS buyer_cnt,
       count(*) FILTER (is_invalid) AS invalid_order_cnt, ifnull(sum(sale), 0)::DOUBLE AS gmv,
       round(10000 * sum(punctual::INTEGER) / count(punctual)) / 100 AS on_time_pct,
       ifnull(n, 0) AS review_cnt, score AS avg_score
FROM raw_sellers LEFT JOIN baskets USING (seller_id) LEFT JOIN opinions USING (seller_id)
GROUP BY seller_id, n, score
