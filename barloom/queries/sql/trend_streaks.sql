-- uses: technical_dataset
WITH runs AS (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS last_date,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
            - row_number() OVER (PARTITION BY symbol, trend_signal ORDER BY trade_date) AS run
    FROM technical_dataset
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, trend_signal,
    count(*) AS sessions,
    arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS change_pct,
    max(trade_date) = last_date AS is_latest
FROM runs
GROUP BY symbol, trend_signal, run, last_date
