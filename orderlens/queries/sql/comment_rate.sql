-- uses: score_distribution
SELECT period AS month, round(10000 * sum(comment_cnt) / sum(review_cnt)) / 100 AS comment_pct
FROM score_distribution WHERE period <> 'all' GROUP BY ALL
