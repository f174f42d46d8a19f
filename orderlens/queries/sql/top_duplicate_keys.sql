SELECT (row_number() OVER (ORDER BY count(*) DESC, review_id))::INTEGER AS rank, review_id, count(*) AS dup_cnt
FROM raw_reviews GROUP BY review_id QUALIFY rank <= 10 AND dup_cnt > 1
