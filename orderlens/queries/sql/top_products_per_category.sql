-- uses: product_summary
SELECT category_en,
       (row_number() OVER (PARTITION BY category_en ORDER BY product_gmv DESC, product_id))::INTEGER AS rank,
       product_id, sold_item_cnt, product_gmv, avg_score,
       round(10000 * round(product_gmv * 100)
             / nullif(sum(round(product_gmv * 100)) OVER (PARTITION BY category_en), 0)) / 100 AS category_gmv_pct
FROM product_summary WHERE sold_item_cnt > 0 AND category_en NOT IN ('unknown', 'uncategorized')
QUALIFY rank <= 10
