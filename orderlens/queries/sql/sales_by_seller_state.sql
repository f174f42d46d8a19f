-- uses: sold_items, dim_seller
SELECT ifnull(earlier.seller_state, 'unknown') AS state_at_purchase,
       ifnull(latest.seller_state, 'unknown') AS state_now,
       count(DISTINCT i.seller_id) AS seller_cnt, count(*) AS item_cnt, ifnull(sum(sale), 0)::DOUBLE AS gmv
FROM sold_items i
ASOF JOIN dim_seller earlier ON i.seller_id = earlier.seller_id AND day >= earlier.effective_start_date
JOIN dim_seller latest ON i.seller_id = latest.seller_id AND latest.is_current
WHERE status = 'delivered' GROUP BY ALL
