-- uses: fact_review
SELECT period, review_score, count(*) AS review_cnt,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY period)) / 100 AS pct,
       sum(has_comment)::BIGINT AS comment_cnt, round(10000 * comment_cnt / count(*)) / 100 AS comment_pct
FROM (SELECT *,
             unnest([ifnull(printf('%04d-%02d', date_key // 10000, date_key // 100 % 100), 'unknown'), 'all']) AS period
      FROM fact_review)
GROUP BY period, review_score
