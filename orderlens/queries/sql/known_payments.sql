-- uses: typed_payments, placed_orders
SELECT *, coalesce(strftime(approved, '%Y-%m'), 'unknown') AS approval_month
FROM typed_payments JOIN placed_orders USING (order_id)
