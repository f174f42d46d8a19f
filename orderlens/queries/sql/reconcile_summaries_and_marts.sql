-- uses: headline_metrics, placed_orders, trade_daily, payment_daily, user_summary, product_summary
-- uses: trade_trend, repurchase_all_period, repurchase_rolling, retention_cohort, rfm_segment
SELECT check_id, round(measured, 4) AS actual, expected::DOUBLE AS expected,
       (round(abs(measured - expected), 4) <= if(check_id = 'C5', 0.001, 0.01)) IS TRUE AS passed
FROM headline_metrics h, LATERAL (VALUES
    ('A1', h.gmv, h.gmv),
    ('A2', h.delivered_orders, h.delivered_orders),
    ('A3', h.buyers, h.buyers),
    ('A4', h.payment_flow, h.payment_flow),
    ('A5', h.platform_income, h.platform_income),
    ('B1', (FROM trade_daily t SELECT sum(t.gmv)), h.gmv),
    ('B2', (FROM trade_daily SELECT sum(delivered_order_cnt)), h.delivered_item_orders),
    ('B3', (FROM trade_daily t SELECT sum(item_amt + freight_amt - t.gmv)), 0),
    ('B4', (FROM payment_daily t SELECT sum(t.payment_flow)), h.payment_flow),
    ('B5', (FROM payment_daily t SELECT sum(t.platform_income)), h.platform_income),
    ('B6', (FROM payment_daily t SELECT sum(t.payment_flow - t.platform_income - t.invalid_payment)), 0),
    ('B7', (FROM user_summary SELECT count(*)), h.buyers),
    ('B8', (FROM user_summary SELECT sum(monetary)), h.gmv),
    ('B9', (FROM user_summary SELECT sum(is_repurchase)), h.repeat_buyers),
    ('B10', (FROM product_summary SELECT count(*)), (FROM raw_products SELECT count(*))),
    ('B11', (FROM product_summary SELECT sum(product_gmv)), h.gmv),
    ('C1', (FROM trade_trend SELECT count(*)), (FROM trade_daily SELECT count(*))),
    ('C2', (FROM trade_trend t SELECT round(sum(round(t.gmv * 100)) / nullif(sum(delivered_order_cnt), 0)) / 100),
           h.aov),
    ('C3', (FROM repurchase_all_period SELECT user_cnt), h.buyers),
    ('C4', (FROM repurchase_all_period SELECT repurchase_user_cnt), h.repeat_buyers),
    ('C5', (FROM repurchase_all_period t SELECT t.repurchase_pct),
           round(1000000 * h.repeat_buyers / nullif(h.buyers, 0)) / 10000),
    ('C6', (FROM repurchase_rolling SELECT count(*)),
           (FROM placed_orders SELECT count(DISTINCT month) WHERE month BETWEEN '2016-12' AND '2018-09')),
    ('C7', (FROM rfm_segment SELECT count(*)), h.buyers),
    ('C8', (FROM rfm_segment SELECT sum(monetary)), h.gmv),
    ('C9', (FROM rfm_segment t SELECT count(DISTINCT t.rfm_segment)), 8),
    ('C10', (FROM retention_cohort SELECT count(DISTINCT n)), 3),
    ('C11', (FROM retention_cohort SELECT count(*) FILTER (cohort_date + n > DATE '2018-10-17')), 0)
) checks (check_id, measured, expected)
