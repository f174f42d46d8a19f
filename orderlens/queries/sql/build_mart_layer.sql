-- uses: trade_trend, repurchase, retention_cohort, rfm_segment
SELECT table_name, DATE '2018-10-18' AS dt, row_cnt, ifnull(base, 0)::BIGINT AS base_total,
       ifnull(hits, 0)::BIGINT AS hit_total
FROM (
    SELECT 'trade_trend', count(*), sum(order_cnt), sum(delivered_order_cnt) FROM trade_trend
    UNION ALL SELECT 'repurchase', count(*), sum(user_cnt), sum(repurchase_user_cnt) FROM repurchase
    UNION ALL SELECT 'retention_cohort', count(*), sum(cohort_size), sum(retained_cnt) FROM retention_cohort
    UNION ALL SELECT 'rfm_segment', count(*), sum(order_cnt), count(*) FILTER (r.rfm_segment = 'key_value')
              FROM rfm_segment r
) tables (table_name, row_cnt, base, hits)
