-- uses: trade_daily
SELECT * EXCLUDE (item_cnt, item_amt, freight_amt, cents), round(cents / nullif(delivered_order_cnt, 0)) / 100 AS aov,
       round(sum(cents) OVER recent / count(*) OVER recent) / 100 AS gmv_ma7,
       round(100 * sum(order_cnt) OVER recent / count(*) OVER recent) / 100 AS order_cnt_ma7
FROM (SELECT *, round(gmv * 100) AS cents FROM trade_daily)
WINDOW recent AS (ORDER BY full_date ROWS 6 PRECEDING)
