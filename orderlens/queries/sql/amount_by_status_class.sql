-- uses: sold_items
SELECT sum(sale)::DOUBLE AS delivered_amt, (sum(amount) FILTER (status = 'canceled'))::DOUBLE AS canceled_amt,
       (sum(amount) FILTER (NOT is_invalid AND status <> 'delivered'))::DOUBLE AS in_progress_amt
FROM sold_items
