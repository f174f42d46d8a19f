SELECT count(DISTINCT product_category_name) AS categories,
       count(DISTINCT product_category_name_english) AS translated_names,
       count(*) - count(product_category_name) AS null_category_products
FROM raw_products LEFT JOIN raw_category_translation USING (product_category_name)
