-- uses: order_amounts
SELECT count(*) AS matched_orders, count(*) FILTER (gap > 0.01) AS mismatch_cnt,
       round(10000 * mismatch_cnt / nullif(matched_orders, 0)) / 100 AS mismatch_pct,
       round(100 * sum(gap) / count(gap)) / 100 AS avg_diff
FROM order_amounts WHERE item_cnt > 0 AND pay_cnt > 0
