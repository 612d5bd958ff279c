-- uses: technical_dataset
WITH averaged AS (
    SELECT symbol, trade_date, close_price,
        avg(close_price) OVER (w ROWS 9 PRECEDING) AS ma_short,
        avg(close_price) OVER (w ROWS 49 PRECEDING) AS ma_mid,
        avg(close_price) OVER (w ROWS 199 PRECEDING) AS ma_long,
        stddev_samp(daily_return) OVER (w ROWS 59 PRECEDING) AS volatility,
        sum(price_gain) OVER (w ROWS 8 PRECEDING) AS gains,
        sum(price_loss) OVER (w ROWS 8 PRECEDING) AS losses
    FROM technical_dataset
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT * EXCLUDE (gains, losses),
    if(losses = 0, 100, 100 * gains / (gains + losses)) AS rsi,
    CASE WHEN close_price - ma_mid > 1e-9 THEN 'BUY'
         WHEN ma_mid - close_price > 1e-9 THEN 'SELL' ELSE 'HOLD' END AS ma_signal,
    CASE WHEN rsi < 20 - 1e-9 THEN 'OVERSOLD'
         WHEN rsi > 80 + 1e-9 THEN 'OVERBOUGHT' ELSE 'NEUTRAL' END AS rsi_signal,
    CASE WHEN least(ma_short - ma_mid, ma_mid - ma_long) > 1e-9 THEN 'UPTREND'
         WHEN least(ma_mid - ma_short, ma_long - ma_mid) > 1e-9 THEN 'DOWNTREND'
         ELSE 'SIDEWAYS' END AS trend_signal
FROM averaged
