-- uses: placed_orders
SELECT period, stage_no, ['placed', 'approved', 'shipped', 'delivered'][stage_no] AS stage,
       reached[stage_no] AS order_cnt, round(10000 * order_cnt / reached[1]) / 100 AS pct
FROM (SELECT period, [count(*), count(approved), count(shipped), count(delivered)] AS reached,
             unnest([1, 2, 3, 4]) AS stage_no
      FROM (SELECT *, unnest([month, 'all']) AS period FROM placed_orders) GROUP BY period)
