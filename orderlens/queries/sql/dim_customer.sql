-- uses: typed_orders, typed_customers
SELECT DISTINCT ON (customer_unique_id) c.* EXCLUDE (customer_id)
FROM typed_customers c JOIN typed_orders USING (customer_id)
ORDER BY customer_unique_id, order_purchase_timestamp DESC NULLS LAST, customer_id DESC
