-- uses: clean_bars
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, trade_date, close_price,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM clean_bars
), steps (symbol, n, trade_date, fast, slow, signal) AS (
    SELECT symbol, n, trade_date, close_price, close_price, 0::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.n, b.trade_date,
        fast + (close_price - fast) * 2 / 13 AS next_fast,
        slow + (close_price - slow) * 2 / 27 AS next_slow,
        signal + (next_fast - next_slow - signal) * 2 / 10
    FROM steps s JOIN numbered b ON b.symbol = s.symbol AND b.n = s.n + 1
)
SELECT symbol, trade_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd,
    signal AS macd_signal, fast - slow - signal AS macd_histogram
FROM steps
