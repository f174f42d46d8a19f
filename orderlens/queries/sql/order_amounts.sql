-- What each order id has in the items and in the payments.
-- uses: typed_items, typed_payments
SELECT order_id, coalesce(i.n, 0) AS item_cnt, coalesce(p.n, 0) AS pay_cnt, ordered, paid,
       abs(paid - ordered) AS gap, installments, pay_types
FROM (SELECT order_id, count(*) AS n, sum(price + freight_value) AS ordered FROM typed_items GROUP BY ALL) i
FULL JOIN (
    SELECT order_id, count(*) AS n, sum(payment_value) AS paid, max(payment_installments) AS installments,
           string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS pay_types
    FROM typed_payments GROUP BY ALL) p USING (order_id)
