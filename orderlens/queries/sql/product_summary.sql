-- uses: dim_product, sold_items, typed_reviews
WITH sales AS (
    SELECT product_id, count(*) AS units, count(DISTINCT order_id) AS baskets, sum(sale) AS sale,
           sum(price) AS price, sum(freight_value) AS freight
    FROM sold_items WHERE status = 'delivered' GROUP BY ALL
), opinions AS (
    SELECT product_id, count(*) AS pairs, round(10000 * sum(review_score) / count(review_score)) / 10000 AS score
    FROM sold_items JOIN typed_reviews USING (order_id) GROUP BY ALL
)
SELECT product_id, product_category_name_english AS category_en, product_category_name AS category_pt,
       ifnull(units, 0) AS sold_item_cnt, ifnull(baskets, 0) AS sold_order_cnt, ifnull(sale, 0)::DOUBLE AS product_gmv,
       ifnull(price, 0)::DOUBLE AS product_amt, ifnull(freight, 0)::DOUBLE AS product_freight,
       ifnull(pairs, 0) AS review_cnt, score AS avg_score
FROM dim_product LEFT JOIN sales USING (product_id) LEFT JOIN opinions USING (product_id)
