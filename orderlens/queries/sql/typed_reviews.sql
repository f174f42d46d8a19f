SELECT review_id, order_id, review_comment_message,
       try_cast(regexp_extract(review_score, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS review_score,
       try_cast(regexp_extract(COLUMNS(['review_creation_date', 'review_answer_timestamp']),
                               '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
FROM raw_reviews
