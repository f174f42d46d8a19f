-- uses: placed_orders
SELECT period, count(*) FILTER (punctual) AS on_time_cnt, count(*) FILTER (NOT punctual) AS late_cnt,
       count(*) - count(punctual) AS unknown_cnt,
       round(10000 * on_time_cnt / nullif(count(punctual), 0)) / 100 AS on_time_pct,
       round(10000 * count(*) FILTER (punctual AND status = 'delivered')
             / nullif(count(punctual) FILTER (status = 'delivered'), 0)) / 100 AS delivered_on_time_pct
FROM (SELECT unnest([month, 'all']) AS period, status, delivered <= promised AS punctual FROM placed_orders)
GROUP BY period
