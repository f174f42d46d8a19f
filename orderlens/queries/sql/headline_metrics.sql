-- uses: sold_items, known_payments, placed_orders, repurchase_all_period, fact_review
FROM (SELECT sum(sale)::DOUBLE AS gmv, count(DISTINCT order_id) AS delivered_item_orders,
             round(100 * sum(sale) / delivered_item_orders) / 100 AS aov
      FROM sold_items WHERE status = 'delivered')
POSITIONAL JOIN (
    SELECT sum(payment_value)::DOUBLE AS payment_flow,
           (sum(payment_value) FILTER (is_invalid))::DOUBLE AS invalid_payment,
           (sum(payment_value) FILTER (NOT is_invalid))::DOUBLE AS platform_income
    FROM known_payments)
POSITIONAL JOIN (SELECT count(*) AS delivered_orders FROM placed_orders WHERE status = 'delivered')
POSITIONAL JOIN (
    SELECT user_cnt AS buyers, repurchase_user_cnt AS repeat_buyers,
           round(10000 * repeat_buyers / nullif(buyers, 0)) / 100 AS repurchase_pct
    FROM repurchase_all_period)
POSITIONAL JOIN (
    SELECT round(10000 * sum((delivered <= promised)::INTEGER) / count(delivered <= promised)) / 100 AS on_time_pct
    FROM placed_orders)
POSITIONAL JOIN (
    SELECT round(sum(epoch(delivered - purchased)) / (864 * count(delivered - purchased))) / 100 AS avg_delivery_days
    FROM placed_orders WHERE status = 'delivered')
POSITIONAL JOIN (SELECT round(10000 * sum(has_comment) / count(*)) / 100 AS comment_pct FROM fact_review)
