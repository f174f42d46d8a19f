-- uses: placed_orders
SELECT 'rolling_90d' AS window_type, snapshot_date, count(*) AS user_cnt,
       count(*) FILTER (n > 1) AS repurchase_user_cnt,
       round(1000000 * repurchase_user_cnt / user_cnt) / 10000 AS repurchase_pct
FROM (SELECT DISTINCT last_day(day) AS snapshot_date FROM placed_orders WHERE month BETWEEN '2016-12' AND '2018-09'),
     LATERAL (SELECT count(*) AS n FROM placed_orders WHERE snapshot_date - day BETWEEN 0 AND 89 GROUP BY buyer)
GROUP BY snapshot_date
