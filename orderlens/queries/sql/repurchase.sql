-- uses: repurchase_all_period, repurchase_rolling
FROM repurchase_all_period UNION ALL FROM repurchase_rolling
