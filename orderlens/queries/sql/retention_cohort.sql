-- uses: placed_orders
SELECT cohort_date, n, count(DISTINCT buyer) AS cohort_size,
       count(DISTINCT buyer) FILTER (day - cohort_date = n) AS retained_cnt,
       round(1000000 * retained_cnt / cohort_size) / 10000 AS retention_pct
FROM (SELECT buyer, day, min(day) OVER (PARTITION BY buyer) AS cohort_date, unnest([7, 30, 90]) AS n FROM placed_orders)
WHERE DATE '2018-10-17' - cohort_date >= n
GROUP BY cohort_date, n
