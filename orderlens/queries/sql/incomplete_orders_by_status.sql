-- uses: itemless_orders_by_status, unpaid_orders_by_status
SELECT 'items' AS missing, * FROM itemless_orders_by_status UNION ALL SELECT 'payments', * FROM unpaid_orders_by_status
