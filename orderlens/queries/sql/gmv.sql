-- uses: sold_items
SELECT month, sum(sale)::DOUBLE AS gmv FROM sold_items WHERE status = 'delivered' GROUP BY ALL
