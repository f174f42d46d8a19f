-- uses: typed_updates
SELECT date_trunc('hour', updated_at) AS window_start, order_status, count(*) AS update_cnt,
       count(*) FILTER (date_trunc('hour', received_at) > updated_at) AS late_cnt,
       max(trunc(epoch(received_at - updated_at)))::BIGINT AS max_lag_seconds
FROM typed_updates GROUP BY ALL
