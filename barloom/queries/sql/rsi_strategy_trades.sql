-- uses: technical_dataset
WITH trades AS (
    SELECT e.symbol, min(e.trade_date) AS entry_date,
        arg_min(e.close_price, e.trade_date) AS entry_price,
        x.trade_date AS exit_date, x.close_price AS exit_price
    FROM (FROM technical_dataset WHERE rsi_signal = 'OVERSOLD') e
    ASOF LEFT JOIN (FROM technical_dataset WHERE rsi_signal = 'OVERBOUGHT') x
        ON x.symbol = e.symbol AND x.trade_date > e.trade_date
    GROUP BY ALL
)
SELECT t.*, exit_price / entry_price - 1 AS trade_return, count(*) - 1 AS sessions_held,
    min(close_price / entry_price) - 1 AS worst_return
FROM trades t
JOIN technical_dataset b
    ON b.symbol = t.symbol AND trade_date BETWEEN entry_date AND coalesce(exit_date, '9999-12-31')
GROUP BY ALL
