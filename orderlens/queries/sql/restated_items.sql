-- The rows of sold_items once the order updates are applied.
-- uses: updated_orders, typed_items
SELECT order_id, customer_unique_id, order_purchase_timestamp::DATE AS day, order_status = 'delivered' AS is_sale,
       price, freight_value
FROM typed_items JOIN updated_orders USING (order_id) JOIN raw_customers USING (customer_id)
WHERE day >= DATE '2016-09-01' AND seller_id IN (SELECT seller_id FROM raw_sellers)
