-- uses: placed_orders
SELECT month, round(sum(seconds) / (864 * count(seconds))) / 100 AS avg_delivery_days
FROM (SELECT month, CASE WHEN status = 'delivered' THEN epoch(delivered - purchased) END AS seconds FROM placed_orders)
GROUP BY ALL
