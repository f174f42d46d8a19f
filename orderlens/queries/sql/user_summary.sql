-- uses: placed_orders, sold_items
SELECT buyer AS customer_unique_id, count(*) AS order_cnt, min(day) AS first_order_date, max(day) AS last_order_date,
       date_diff('day', max(day), DATE '2018-10-18') AS recency_days,
       (SELECT ifnull(sum(sale), 0) FROM sold_items i WHERE i.buyer = o.buyer)::DOUBLE AS monetary,
       (count(*) > 1)::INTEGER AS is_repurchase
FROM placed_orders o GROUP BY buyer
