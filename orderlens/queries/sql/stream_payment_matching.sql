-- uses: order_amounts
SELECT order_id,
       CASE WHEN pay_cnt = 0 THEN 'no_payment' WHEN item_cnt = 0 THEN 'no_items' WHEN gap IS NULL THEN 'no_amount'
            WHEN paid > ordered THEN 'overpaid' ELSE 'underpaid' END AS issue,
       item_cnt, pay_cnt, ordered::DOUBLE AS order_amt, paid::DOUBLE AS pay_amt
FROM order_amounts WHERE (gap <= 0.01) IS NOT TRUE
