-- uses: user_summary, updated_orders, restated_items
WITH b AS (
    SELECT customer_unique_id, count(*) AS order_cnt, min(order_purchase_timestamp)::DATE AS first_order_date,
           max(order_purchase_timestamp)::DATE AS last_order_date,
           (SELECT ifnull(sum(price + freight_value), 0) FROM restated_items i
            WHERE is_sale AND i.customer_unique_id = c.customer_unique_id)::DOUBLE AS monetary
    FROM updated_orders JOIN raw_customers c USING (customer_id) GROUP BY customer_unique_id
), pairs AS (
    SELECT customer_unique_id, a.monetary AS monetary_a, b.monetary AS monetary_b,
           concat_ws(',', if(a.first_order_date IS DISTINCT FROM b.first_order_date, 'first_order_date', NULL),
                     if((a.order_cnt > 1) <> (b.order_cnt > 1), 'is_repurchase', NULL),
                     if(a.last_order_date IS DISTINCT FROM b.last_order_date, 'last_order_date', NULL),
                     if(abs(a.monetary - b.monetary) > 0.011, 'monetary', NULL),
                     if(a.order_cnt <> b.order_cnt, 'order_cnt', NULL),
                     if(a.last_order_date IS DISTINCT FROM b.last_order_date, 'recency_days', NULL)) AS unequal,
           CASE WHEN b.order_cnt IS NULL THEN 'only_a' WHEN a.order_cnt IS NULL THEN 'only_b'
                WHEN unequal <> '' THEN 'changed' END AS difference
    FROM user_summary a FULL JOIN b USING (customer_unique_id)
)
SELECT customer_unique_id, difference, if(difference = 'changed', unequal, NULL) AS changed_columns,
       monetary_a, monetary_b
FROM pairs WHERE difference NOTNULL
