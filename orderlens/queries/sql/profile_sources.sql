-- uses: row_counts, key_uniqueness, null_counts, identity_cardinality, join_fanout, date_span
SELECT table_name AS subject, 'rows' AS measure, row_cnt::DOUBLE AS value FROM row_counts
UNION ALL SELECT table_name, 'distinct_keys', distinct_keys FROM key_uniqueness
UNION ALL SELECT table_name || '.' || column_name, 'nulls', null_cnt FROM null_counts
UNION ALL SELECT 'buyers', unnest(['distinct', 'mean_rows']), unnest([buyers, rows_per_buyer]) FROM identity_cardinality
UNION ALL SELECT 'zips', unnest(['distinct', 'mean_rows', 'max_rows']), unnest([distinct_keys, mean_rows, max_rows])
          FROM join_fanout
UNION ALL SELECT 'purchase_days', unnest(['distinct', 'first', 'last']),
                 unnest([active_days, strftime(first_day, '%Y%m%d')::INTEGER, strftime(last_day, '%Y%m%d')::INTEGER])
          FROM date_span
