-- uses: placed_orders
SELECT month, round(10000 * count(*) FILTER (n > 1) / count(*)) / 100 AS repurchase_pct
FROM (SELECT month, buyer, count(*) AS n FROM placed_orders GROUP BY ALL) GROUP BY ALL
