-- uses: technical_dataset
SELECT symbol, trade_date, company_name, sector, close_price, rsi,
    ma_signal, rsi_signal, trend_signal,
    close_price / lag(close_price, 5) OVER w - 1 AS change_5,
    close_price / lag(close_price, 20) OVER w - 1 AS change_20,
    close_price / lag(close_price, 252) OVER w - 1 AS change_252,
    max(close_price) OVER (w ROWS 251 PRECEDING) AS high_252,
    min(close_price) OVER (w ROWS 251 PRECEDING) AS low_252,
    trade_date = max(trade_date) OVER () AS is_current
FROM technical_dataset
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY lead(trade_date) OVER w IS NULL
