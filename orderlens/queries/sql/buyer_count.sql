-- uses: placed_orders
SELECT month, count(DISTINCT buyer) AS buyers FROM placed_orders GROUP BY ALL
