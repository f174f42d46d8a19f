-- uses: trade_daily
FROM trade_daily
