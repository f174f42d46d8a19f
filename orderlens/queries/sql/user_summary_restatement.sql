-- uses: user_summary, updated_orders, restated_items
WITH latest AS (
    SELECT customer_unique_id, count(*) AS order_cnt, min(order_purchase_timestamp)::DATE AS first_order_date,
           max(order_purchase_timestamp)::DATE AS last_order_date,
           date_diff('day', last_order_date, DATE '2018-10-18') AS recency_days,
           (SELECT ifnull(sum(price + freight_value) FILTER (is_sale), 0) FROM restated_items i
            WHERE i.customer_unique_id = c.customer_unique_id)::DOUBLE AS monetary,
           (count(*) > 1)::INTEGER AS is_repurchase
    FROM updated_orders JOIN raw_customers c USING (customer_id) GROUP BY customer_unique_id
)
SELECT latest.*, round(latest.monetary - ifnull(earlier.monetary, 0), 2) AS monetary_change,
       latest IS DISTINCT FROM earlier AS is_restated
FROM latest LEFT JOIN user_summary earlier ON latest.customer_unique_id = earlier.customer_unique_id
