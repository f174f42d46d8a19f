-- uses: sold_items
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS full_date, count(DISTINCT order_id) AS order_cnt,
       count(DISTINCT order_id) FILTER (status = 'delivered') AS delivered_order_cnt, count(*) AS item_cnt,
       ifnull(sum(sale), 0)::DOUBLE AS gmv,
       ifnull(sum(price) FILTER (status = 'delivered'), 0)::DOUBLE AS item_amt,
       ifnull(sum(freight_value) FILTER (status = 'delivered'), 0)::DOUBLE AS freight_amt
FROM sold_items GROUP BY day
