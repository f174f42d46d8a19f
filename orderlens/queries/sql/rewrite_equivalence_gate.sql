-- uses: sold_items, headline_metrics, customer_payments, paid_order_count, calendar_moving_average
-- uses: amount_by_status_class
SELECT case_id, rows_a::BIGINT AS rows_a, rows_b::BIGINT AS rows_b, ifnull(a, 0)::DOUBLE AS total_a,
       ifnull(b, total_a)::DOUBLE AS total_b, total_a = total_b AS passed
FROM (
    SELECT 'C1', count(*), count(*), sum(price), NULL FROM sold_items
    UNION ALL SELECT 'C2', 1, 1, delivered_item_orders, delivered_orders FROM headline_metrics
    UNION ALL SELECT 'C3', count(*), count(*), sum(total_paid::DECIMAL(18, 2)), NULL FROM customer_payments
    UNION ALL SELECT 'C4', 1, 1, paid_order_cnt, NULL FROM paid_order_count
    UNION ALL SELECT 'C5', count(*), count(*), sum(gmv_ma7), NULL FROM calendar_moving_average
    UNION ALL SELECT 'C6', 3, 1, round(list_sum([delivered_amt, canceled_amt, in_progress_amt]), 2), NULL
              FROM amount_by_status_class
    UNION ALL SELECT 'C7', 1, 1, gmv, NULL FROM headline_metrics
) cases (case_id, rows_a, rows_b, a, b)
