-- uses: sold_items
SELECT grain, period, count(DISTINCT order_id) AS order_cnt, count(DISTINCT buyer) AS buyer_cnt, count(*) AS item_cnt,
       ifnull(sum(sale), 0)::DOUBLE AS gmv, round(round(gmv * 100) / order_cnt) / 100 AS aov,
       round(round(gmv * 100) / buyer_cnt) / 100 AS gmv_per_buyer
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
             unnest([month, year(day) || '-Q' || quarter(day), year(day)::VARCHAR, 'all']) AS period
      FROM sold_items WHERE status = 'delivered')
GROUP BY grain, period
