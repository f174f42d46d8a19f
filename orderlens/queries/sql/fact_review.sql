-- uses: typed_reviews, placed_orders
SELECT review_id, order_id, strftime(review_creation_date, '%Y%m%d')::INTEGER AS date_key, buyer AS customer_key,
       review_score, (regexp_matches(review_comment_message, '[^ ]') IS TRUE)::INTEGER AS has_comment,
       EXISTS (FROM raw_reviews other WHERE other.review_id = r.review_id AND other.order_id <> r.order_id)::INTEGER
           AS is_review_id_reused
FROM typed_reviews r JOIN placed_orders USING (order_id)
