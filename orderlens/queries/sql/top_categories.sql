-- uses: product_summary
SELECT (row_number() OVER (ORDER BY gmv DESC, category_en))::INTEGER AS rank, *
FROM (SELECT category_en, count(*) AS product_cnt, sum(sold_item_cnt)::BIGINT AS sold_item_cnt,
             sum(round(product_gmv * 100)) / 100 AS gmv
      FROM product_summary WHERE category_en NOT IN ('unknown', 'uncategorized') GROUP BY ALL)
QUALIFY rank <= 10
