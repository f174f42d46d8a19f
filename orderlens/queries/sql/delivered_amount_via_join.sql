-- uses: sold_items
SELECT sum(sale)::DOUBLE AS delivered_amt FROM sold_items
