-- uses: trade_daily
SELECT today.full_date, today.gmv, avg(earlier.gmv) AS gmv_ma7
FROM trade_daily today JOIN trade_daily earlier ON today.full_date - earlier.full_date BETWEEN 0 AND 6
GROUP BY ALL
