SELECT count(*) AS row_cnt, count(DISTINCT customer_id) AS customer_ids, count(DISTINCT customer_unique_id) AS buyers,
       round(10000 * row_cnt / nullif(buyers, 0)) / 10000 AS rows_per_buyer
FROM raw_customers
