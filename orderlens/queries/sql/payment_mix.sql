-- uses: typed_payments
SELECT payment_type, count(*) AS payment_cnt,
       round(100 * sum(payment_installments) / count(payment_installments)) / 100 AS avg_installments,
       sum(payment_value)::DOUBLE AS total_value
FROM typed_payments GROUP BY ALL
