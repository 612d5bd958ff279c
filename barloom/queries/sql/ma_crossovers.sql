-- uses: technical_dataset
WITH pairs AS (
    SELECT symbol, trade_date, close_price, unnest(['5_20', '20_50']) AS ma_pair,
        unnest([ma_5, ma_20]) AS fast_ma, unnest([ma_20, ma_50]) AS slow_ma
    FROM technical_dataset
)
SELECT symbol, ma_pair, trade_date, if(fast_ma > slow_ma, 'BUY', 'SELL') AS direction,
    close_price, fast_ma, slow_ma
FROM pairs
WHERE abs(fast_ma - slow_ma) > 1e-9
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol, ma_pair ORDER BY trade_date)
