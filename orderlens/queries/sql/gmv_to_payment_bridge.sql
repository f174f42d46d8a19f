-- uses: placed_orders, sold_items, typed_payments
WITH money AS (
    SELECT month, status, is_invalid,
           (SELECT ifnull(sum(amount), 0) FROM sold_items i WHERE i.order_id = o.order_id) AS sold,
           (SELECT ifnull(sum(payment_value), 0) FROM typed_payments p WHERE p.order_id = o.order_id) AS paid
    FROM placed_orders o
), bridge AS (
    SELECT month AS purchase_month, sum(if(status = 'delivered', sold, 0)) AS gmv,
           sum(if(status = 'delivered' AND paid > sold, paid - sold, 0)) AS overpaid,
           sum(if(status = 'delivered' AND paid < sold, sold - paid, 0)) AS underpaid,
           sum(if(status <> 'delivered' AND NOT is_invalid, paid, 0)) AS in_progress_paid,
           gmv + overpaid - underpaid + in_progress_paid AS platform_income,
           sum(if(is_invalid, paid, 0)) AS invalid_paid, sum(if(status IS NULL, paid, 0)) AS no_status_paid,
           platform_income + invalid_paid + no_status_paid AS payment_flow
    FROM money GROUP BY month
)
SELECT purchase_month, COLUMNS(* EXCLUDE purchase_month)::DOUBLE FROM bridge
