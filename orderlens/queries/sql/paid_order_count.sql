-- uses: known_payments
SELECT count(DISTINCT order_id) AS paid_order_cnt FROM known_payments
