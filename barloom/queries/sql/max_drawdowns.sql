-- uses: split_adjusted_bars
WITH falls AS (
    SELECT symbol, trade_date,
        1 - adj_close / max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS fall,
        if(fall < 1e-9, 0, fall) AS drawdown
    FROM split_adjusted_bars
), episodes AS (
    SELECT *, max(drawdown) OVER w AS deepest,
        max(trade_date) FILTER (drawdown = 0) OVER (w ORDER BY trade_date) AS peak,
        min(trade_date) FILTER (drawdown = 0) OVER (w ORDER BY trade_date DESC) AS recovery,
        drawdown > 0 AND deepest - drawdown <= 1e-9 AS is_trough
    FROM falls
    WINDOW w AS (PARTITION BY symbol)
)
SELECT symbol, max(drawdown) AS max_drawdown,
    min(peak) FILTER (is_trough) AS peak_date,
    min(trade_date) FILTER (is_trough) AS trough_date,
    min(recovery) FILTER (is_trough) AS recovery_date,
    arg_max(drawdown, trade_date) AS current_drawdown,
    max(underwater) AS longest_underwater
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, peak) - 1 AS underwater FROM episodes)
GROUP BY symbol
