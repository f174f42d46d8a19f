SELECT (row_number() OVER (ORDER BY count(*) DESC, seller_id))::INTEGER AS rank, seller_id, count(*) AS item_cnt
FROM raw_order_items GROUP BY seller_id QUALIFY rank = 1
