-- uses: rfm_segment, placed_orders, sold_items
WITH buyers_then AS (
    SELECT buyer, count(*) > 1 AS frequent, max(day) AS latest,
           (SELECT ifnull(sum(sale), 0) FROM sold_items i
            WHERE i.buyer = o.buyer AND i.day < DATE '2018-07-20') AS spend
    FROM placed_orders o WHERE day < DATE '2018-07-20' GROUP BY buyer
), segments_then AS (
    SELECT buyer, spend, if(ntile(5) OVER (ORDER BY spend, buyer) > 3, 'key_', 'general_')
           || if(ntile(5) OVER (ORDER BY latest, buyer) > 3, if(frequent, 'value', 'develop'),
                 if(frequent, 'keep', 'win_back')) AS segment
    FROM buyers_then
)
SELECT ifnull(segment, 'new') AS from_segment, r.rfm_segment AS to_segment, count(*) AS user_cnt,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY segment)) / 100 AS pct,
       sum(monetary::DECIMAL(18, 2) - ifnull(spend, 0))::DOUBLE AS added_gmv
FROM rfm_segment r LEFT JOIN segments_then ON buyer = customer_unique_id
GROUP BY segment, r.rfm_segment
