-- uses: clean_bars
WITH moves AS (
    SELECT *,
        avg(close_price) OVER (w ROWS 4 PRECEDING) AS ma_5,
        avg(close_price) OVER (w ROWS 19 PRECEDING) AS ma_20,
        avg(close_price) OVER (w ROWS 49 PRECEDING) AS ma_50,
        close_price - lag(close_price) OVER w AS price_change_1d,
        price_change_1d / lag(close_price) OVER w AS price_change_pct_1d,
        stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING) AS volatility_20d,
        CASE WHEN price_change_1d > 0 THEN price_change_1d ELSE 0 END AS price_gain,
        CASE WHEN price_change_1d < 0 THEN -price_change_1d ELSE 0 END AS price_loss
    FROM clean_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), averaged AS (
    SELECT *, avg(price_gain) OVER w AS avg_gain_14, avg(price_loss) OVER w AS avg_loss_14
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING)
)
SELECT *,
    if(avg_loss_14 = 0, 100, 100 * avg_gain_14 / (avg_gain_14 + avg_loss_14)) AS rsi,
    CASE WHEN close_price - ma_20 > 1e-9 THEN 'BUY'
         WHEN ma_20 - close_price > 1e-9 THEN 'SELL' ELSE 'HOLD' END AS ma_signal,
    CASE WHEN rsi < 30 - 1e-9 THEN 'OVERSOLD'
         WHEN rsi > 70 + 1e-9 THEN 'OVERBOUGHT' ELSE 'NEUTRAL' END AS rsi_signal,
    CASE WHEN least(ma_5 - ma_20, ma_20 - ma_50) > 1e-9 THEN 'UPTREND'
         WHEN least(ma_20 - ma_5, ma_50 - ma_20) > 1e-9 THEN 'DOWNTREND'
         ELSE 'SIDEWAYS' END AS trend_signal
FROM averaged
