-- uses: placed_orders
SELECT period, count(*) AS order_cnt, count(delivered - purchased) AS timed_cnt,
       round(sum(epoch(delivered - purchased)) / (864 * timed_cnt)) / 100 AS avg_days,
       round(median(epoch(delivered - purchased)) / 864) / 100 AS median_days,
       round(sum(epoch(approved - purchased)) / (864 * count(approved - purchased))) / 100 AS avg_purchase_to_approve,
       round(sum(epoch(shipped - approved)) / (864 * count(shipped - approved))) / 100 AS avg_approve_to_carrier,
       round(sum(epoch(delivered - shipped)) / (864 * count(delivered - shipped))) / 100 AS avg_carrier_to_delivered,
       round(sum(epoch(delivered - promised)) / (864 * count(delivered - promised))) / 100 AS avg_actual_vs_estimated
FROM (SELECT *, unnest([month, 'all']) AS period FROM placed_orders WHERE status = 'delivered')
GROUP BY period
