-- uses: trade_daily, payment_daily, user_summary, product_summary
SELECT table_name, DATE '2018-10-18' AS dt, row_cnt, ifnull(order_sum, 0)::BIGINT AS order_total,
       ifnull(cents, 0) / 100 AS amount_total
FROM (
    SELECT 'trade_daily', count(*), sum(order_cnt), sum(round(gmv * 100)) FROM trade_daily
    UNION ALL SELECT 'payment_daily', count(*), sum(paid_order_cnt), sum(round(payment_flow * 100)) FROM payment_daily
    UNION ALL SELECT 'user_summary', count(*), sum(order_cnt), sum(round(monetary * 100)) FROM user_summary
    UNION ALL SELECT 'product_summary', count(*), sum(sold_order_cnt), sum(round(product_gmv * 100))
           FROM product_summary
) tables (table_name, row_cnt, order_sum, cents)
