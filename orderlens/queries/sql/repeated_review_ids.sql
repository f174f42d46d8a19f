-- uses: top_duplicate_keys, typed_reviews
SELECT * EXCLUDE (review_comment_message) FROM top_duplicate_keys JOIN typed_reviews USING (review_id)
