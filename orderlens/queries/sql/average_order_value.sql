-- uses: sold_items
SELECT month, round(100 * sum(sale) / count(DISTINCT order_id) FILTER (status = 'delivered')) / 100 AS aov
FROM sold_items GROUP BY ALL
