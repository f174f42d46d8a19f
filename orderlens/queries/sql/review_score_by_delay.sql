-- uses: typed_reviews, placed_orders
SELECT ceil(epoch(delivered - promised) / 86400)::INTEGER AS delay_days, count(*) AS review_cnt,
       count(*) FILTER (review_score < 3) AS low_cnt, round(10000 * low_cnt / count(*)) / 100 AS low_pct,
       round(10000 * sum(review_score) / count(*)) / 10000 AS avg_score
FROM typed_reviews JOIN placed_orders USING (order_id) WHERE review_score IS NOT NULL GROUP BY 1
