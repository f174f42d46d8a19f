-- Orders with a known customer, under short names.
-- uses: typed_orders, typed_customers
SELECT order_id, customer_unique_id AS buyer, order_status AS status, customer_zip_code_prefix AS zip, customer_state,
       order_purchase_timestamp AS purchased, order_approved_at AS approved,
       order_delivered_carrier_date AS shipped, order_delivered_customer_date AS delivered,
       order_estimated_delivery_date AS promised,
       purchased::DATE AS day, coalesce(strftime(purchased, '%Y-%m'), 'unknown') AS month,
       status IN ('canceled', 'unavailable') AS is_invalid
FROM typed_orders JOIN typed_customers USING (customer_id)
