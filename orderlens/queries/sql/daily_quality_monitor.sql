-- uses: placed_orders, order_amounts
SELECT *, round(10000 * unpaid_cnt / order_cnt) / 100 AS unpaid_pct,
       round(10000 * sum(unpaid_cnt) OVER week_before / sum(order_cnt) OVER week_before) / 100 AS prior_unpaid_pct
FROM (SELECT day AS full_date, count(*) AS order_cnt, count(*) FILTER (ifnull(pay_cnt, 0) = 0) AS unpaid_cnt,
             count(*) FILTER (status = 'delivered' AND ifnull(item_cnt, 0) = 0) AS delivered_itemless_cnt,
             count(*) FILTER (status = 'delivered' AND delivered IS NULL) AS delivered_untimed_cnt
      FROM placed_orders LEFT JOIN order_amounts USING (order_id) WHERE day NOTNULL GROUP BY ALL)
WINDOW week_before AS (ORDER BY full_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
