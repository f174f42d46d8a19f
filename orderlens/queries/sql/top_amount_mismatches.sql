-- uses: order_amounts
SELECT (row_number() OVER (ORDER BY gap DESC, order_id))::INTEGER AS rank, order_id, ordered::DOUBLE AS order_amt,
       paid::DOUBLE AS pay_amt, (paid - ordered)::DOUBLE AS diff, pay_cnt, pay_types
FROM order_amounts WHERE gap > 0.01 QUALIFY rank <= 15
