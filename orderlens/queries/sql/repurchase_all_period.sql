-- uses: placed_orders
SELECT 'all_period' AS window_type, DATE '2018-10-17' AS snapshot_date, count(*) AS user_cnt,
       count(*) FILTER (n > 1) AS repurchase_user_cnt,
       round(1000000 * repurchase_user_cnt / nullif(user_cnt, 0)) / 10000 AS repurchase_pct
FROM (SELECT count(*) AS n FROM placed_orders GROUP BY buyer)
