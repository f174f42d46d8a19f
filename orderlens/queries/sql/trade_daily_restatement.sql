-- uses: trade_daily, restated_items
WITH latest AS (
    SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS full_date, count(DISTINCT order_id) AS order_cnt,
           count(DISTINCT order_id) FILTER (is_sale) AS delivered_order_cnt, count(*) AS item_cnt,
           ifnull(sum(price + freight_value) FILTER (is_sale), 0)::DOUBLE AS gmv,
           ifnull(sum(price) FILTER (is_sale), 0)::DOUBLE AS item_amt,
           ifnull(sum(freight_value) FILTER (is_sale), 0)::DOUBLE AS freight_amt
    FROM restated_items GROUP BY day
)
SELECT latest.*, round(latest.gmv - ifnull(earlier.gmv, 0), 2) AS gmv_change,
       latest IS DISTINCT FROM earlier AS is_restated
FROM latest LEFT JOIN trade_daily earlier ON latest.date_key = earlier.date_key
