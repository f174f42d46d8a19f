-- uses: rfm_segment
SELECT r.rfm_segment, count(*) AS user_cnt, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS user_pct,
       sum(round(monetary * 100)) / 100 AS gmv
FROM rfm_segment r GROUP BY r.rfm_segment
