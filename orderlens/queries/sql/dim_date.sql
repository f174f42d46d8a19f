-- uses: typed_orders
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, left(d::VARCHAR, 7) AS year_month,
       day(d)::INTEGER AS day, strftime(d, '%V')::INTEGER AS week_of_year, strftime(d, '%u')::INTEGER AS day_of_week,
       strftime(d, '%A') AS day_name, day_name LIKE 'S%' AS is_weekend
FROM (
    SELECT unnest(range(date_trunc('month', min(order_purchase_timestamp)),
                        date_trunc('year', max(order_purchase_timestamp)) + INTERVAL 1 YEAR, INTERVAL 1 DAY)) AS d
    FROM typed_orders)
