-- uses: distinct_trades, clean_bars
WITH moves AS (
    SELECT t.*, close_price AS previous_close, price / close_price - 1 AS change
    FROM distinct_trades t
    ASOF JOIN clean_bars b ON b.symbol = t.symbol AND b.trade_date < t.traded_at::DATE
)
SELECT symbol, traded_at::DATE AS trade_date, if(change > 0, 'UP', 'DOWN') AS direction,
    previous_close, count(*) AS trades,
    first(trade_id ORDER BY traded_at, trade_id) AS first_trade_id,
    min(traded_at) AS first_traded_at,
    first(price ORDER BY traded_at, trade_id) AS first_price,
    arg_max(change, abs(change)) AS largest_move
FROM moves
WHERE abs(change) > 0.05 + 1e-9
GROUP BY ALL
