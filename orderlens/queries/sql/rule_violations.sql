-- uses: typed_items, typed_orders, order_amounts
UNPIVOT (
    FROM (SELECT count(*) FILTER (least(price, freight_value) < 0) AS negative_amount,
                 count(*) FILTER (price = 0) AS zero_price
          FROM typed_items)
    POSITIONAL JOIN (
        SELECT count(*) FILTER (order_purchase_timestamp > order_delivered_customer_date) AS delivered_before_purchase,
               count(*) FILTER (order_estimated_delivery_date < order_delivered_customer_date)
                      AS delivered_after_promise
        FROM typed_orders)
    POSITIONAL JOIN (SELECT count(*) FILTER (gap > 0.01) AS amount_mismatch FROM order_amounts)
) ON COLUMNS(*) INTO NAME rule VALUE violation_cnt
