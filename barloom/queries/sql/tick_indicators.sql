-- uses: distinct_trades
WITH moves AS (
    SELECT *, price - lag(price) OVER (PARTITION BY symbol ORDER BY traded_at, trade_id) AS change
    FROM distinct_trades
)
SELECT trade_id, symbol, traded_at, price,
    avg(price) OVER (w ROWS 4 PRECEDING) AS ma_5,
    avg(price) OVER (w ROWS 19 PRECEDING) AS ma_20,
    avg(price) OVER (w ROWS 49 PRECEDING) AS ma_50,
    CASE WHEN min(change) OVER (w ROWS 13 PRECEDING) < 0
        THEN 100 * sum(greatest(change, 0)) OVER (w ROWS 13 PRECEDING)
            / sum(abs(change)) OVER (w ROWS 13 PRECEDING)
        ELSE 100 END AS rsi,
    CASE WHEN price - ma_20 > 1e-9 THEN 'BUY'
         WHEN ma_20 - price > 1e-9 THEN 'SELL' ELSE 'HOLD' END AS ma_signal,
    sum(price * shares) OVER today / sum(shares) OVER today AS session_vwap
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY traded_at, trade_id),
    today AS (PARTITION BY symbol, traded_at::DATE ORDER BY traded_at, trade_id)
