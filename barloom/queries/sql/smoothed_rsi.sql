-- uses: technical_dataset
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, trade_date, price_gain, price_loss, avg_gain_14, avg_loss_14, rsi,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM technical_dataset
), steps (symbol, n, trade_date, avg_gain, avg_loss, simple_rsi) AS (
    SELECT symbol, n, trade_date, avg_gain_14, avg_loss_14, rsi FROM numbered WHERE n = 15
    UNION ALL
    SELECT b.symbol, b.n, b.trade_date,
        (13 * avg_gain + price_gain) / 14, (13 * avg_loss + price_loss) / 14, rsi
    FROM steps s JOIN numbered b ON b.symbol = s.symbol AND b.n = s.n + 1
)
SELECT symbol, trade_date, avg_gain, avg_loss,
    if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS smoothed_rsi, simple_rsi
FROM steps
