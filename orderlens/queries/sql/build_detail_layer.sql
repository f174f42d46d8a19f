-- uses: dim_date, dim_seller, dim_customer, dim_product, dim_geolocation
-- uses: fact_order_item, fact_payment, fact_review, fact_delivery
SELECT table_name, DATE '2018-10-18' AS dt, count(*) AS row_cnt, count(DISTINCT cells[:1]) AS key_cnt,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells
FROM (
    SELECT 'dim_date', to_json(t) ->> '$.*' FROM dim_date t
    UNION ALL SELECT 'dim_seller', to_json(t) ->> '$.*' FROM dim_seller t
    UNION ALL SELECT 'dim_customer', to_json(t) ->> '$.*' FROM dim_customer t
    UNION ALL SELECT 'dim_product', to_json(t) ->> '$.*' FROM dim_product t
    UNION ALL SELECT 'dim_geolocation', to_json(t) ->> '$.*' FROM dim_geolocation t
    UNION ALL SELECT 'fact_order_item', to_json(t) ->> '$.*' FROM fact_order_item t
    UNION ALL SELECT 'fact_payment', to_json(t) ->> '$.*' FROM fact_payment t
    UNION ALL SELECT 'fact_review', to_json(t) ->> '$.*' FROM fact_review t
    UNION ALL SELECT 'fact_delivery', to_json(t) ->> '$.*' FROM fact_delivery t
) tables (table_name, cells)
GROUP BY table_name
