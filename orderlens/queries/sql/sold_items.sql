-- Items of known orders and sellers since the history starts. "sale" is the amount, if delivered.
-- uses: typed_items, placed_orders
SELECT *, price + freight_value AS amount, CASE WHEN status = 'delivered' THEN amount END AS sale
FROM typed_items JOIN placed_orders USING (order_id)
WHERE day >= DATE '2016-09-01' AND seller_id IN (SELECT seller_id FROM raw_sellers)
