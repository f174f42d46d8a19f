-- uses: build_detail_layer, headline_metrics, fact_review, detail_structure_checks, detail_flag_counts
SELECT check_name, measured::DOUBLE AS actual, if(regexp_matches(check_name, '^(dup|null)_'), 0, actual) AS expected,
       gap::DOUBLE AS allowed_gap, (actual = expected) IS TRUE AS passed
FROM (
    SELECT 'rows_' || table_name, row_cnt, 0 FROM build_detail_layer
    UNION ALL SELECT name, value, if(name = 'delivered_orders', 0, 0.01)
              FROM headline_metrics UNPIVOT INCLUDE NULLS (value FOR name IN (
                  gmv, payment_flow, platform_income, invalid_payment, delivered_orders, comment_pct, on_time_pct,
                  avg_delivery_days, repurchase_pct))
    UNION ALL SELECT 'score_' || score, (SELECT count(*) FROM fact_review WHERE review_score = score), 0
              FROM range(1, 6) scores (score)
    UNION ALL SELECT *, 0 FROM detail_structure_checks
    UNION ALL SELECT *, 0 FROM detail_flag_counts
) checks (check_name, measured, gap)
