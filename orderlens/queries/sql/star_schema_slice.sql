-- uses: sold_items, dim_product, dim_customer
SELECT year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, isodow(day) > 5 AS is_weekend,
       ifnull(product_category_name_english, 'unknown') AS category,
       ifnull(c.customer_state, 'unknown') AS customer_state,
       count(*) AS item_cnt, count(DISTINCT order_id) AS order_cnt, ifnull(sum(sale), 0)::DOUBLE AS gmv
FROM sold_items LEFT JOIN dim_product USING (product_id) JOIN dim_customer c ON buyer = customer_unique_id
WHERE status = 'delivered' GROUP BY ALL
