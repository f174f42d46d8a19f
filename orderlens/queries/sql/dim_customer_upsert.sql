-- uses: dim_customer, typed_orders, updated_orders, typed_customers
WITH latest AS (
    SELECT DISTINCT ON (customer_unique_id) c.* EXCLUDE (customer_id)
    FROM typed_customers c JOIN (FROM typed_orders UNION ALL BY NAME FROM updated_orders) USING (customer_id)
    ORDER BY customer_unique_id, order_purchase_timestamp DESC NULLS LAST, customer_id DESC
)
SELECT latest.*, CASE WHEN earlier.customer_unique_id IS NULL THEN 'inserted'
                      WHEN latest IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change
FROM latest LEFT JOIN dim_customer earlier ON latest.customer_unique_id = earlier.customer_unique_id
