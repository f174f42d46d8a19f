-- uses: placed_orders
SELECT month, count(*) FILTER (status = 'delivered') AS delivered_orders FROM placed_orders GROUP BY ALL
