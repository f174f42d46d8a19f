-- uses: user_summary
SELECT customer_unique_id, recency_days, order_cnt, monetary,
       (ntile(5) OVER by_recency)::INTEGER AS r_score, [2, 4, 5][least(order_cnt, 3)] AS f_score,
       (ntile(5) OVER by_spend)::INTEGER AS m_score,
       if(m_score > 3, 'key_', 'general_')
           || if(r_score > 3, if(f_score > 3, 'value', 'develop'), if(f_score > 3, 'keep', 'win_back')) AS rfm_segment
FROM user_summary
WINDOW by_recency AS (ORDER BY recency_days DESC NULLS LAST, customer_unique_id),
       by_spend AS (ORDER BY monetary, customer_unique_id)
