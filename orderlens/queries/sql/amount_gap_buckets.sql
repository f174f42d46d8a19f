-- uses: order_amounts
SELECT CASE WHEN gap <= 0.01 THEN '0_equal' WHEN share < 0.05 THEN '1_under_5pct'
            WHEN share < 0.2 THEN '2_under_20pct' ELSE '3_larger' END AS diff_bucket,
       count(*) AS order_cnt, round(100 * sum(installments) / count(installments)) / 100 AS avg_installments
FROM (SELECT *, (gap * 100) / nullif(ordered * 100, 0) AS share FROM order_amounts)
WHERE item_cnt > 0 AND pay_cnt > 0 GROUP BY ALL
