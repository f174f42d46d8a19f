-- uses: placed_orders, order_amounts
SELECT status AS order_status,
       CASE WHEN delivered NOTNULL THEN 'delivered' WHEN shipped NOTNULL THEN 'shipped'
            WHEN approved NOTNULL THEN 'approved' ELSE 'placed' END AS last_stage,
       count(*) AS order_cnt, count(*) FILTER (ifnull(item_cnt, 0) = 0) AS itemless_cnt,
       ifnull(sum(paid), 0)::DOUBLE AS paid_amt
FROM placed_orders LEFT JOIN order_amounts USING (order_id) WHERE is_invalid GROUP BY ALL
