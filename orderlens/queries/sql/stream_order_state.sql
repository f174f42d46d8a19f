-- uses: typed_updates
SELECT order_id, update_id AS last_update_id, updated_at, order_status,
       (order_delivered_customer_date <= order_estimated_delivery_date)::INTEGER AS is_on_time,
       count(*) OVER (PARTITION BY order_id) AS update_cnt
FROM typed_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
