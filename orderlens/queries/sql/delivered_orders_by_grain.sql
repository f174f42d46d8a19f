-- uses: headline_metrics
SELECT delivered_item_orders, delivered_orders FROM headline_metrics
