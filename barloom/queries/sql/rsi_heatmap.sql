-- uses: technical_dataset
SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS sessions,
    avg(rsi) AS avg_rsi, arg_max(rsi, trade_date) AS month_end_rsi,
    count(*) FILTER (rsi_signal = 'OVERSOLD') AS oversold_sessions,
    count(*) FILTER (rsi_signal = 'OVERBOUGHT') AS overbought_sessions,
    CASE WHEN avg(rsi) < 30 - 1e-9 THEN 'OVERSOLD'
         WHEN avg(rsi) > 70 + 1e-9 THEN 'OVERBOUGHT' ELSE 'NEUTRAL' END AS rsi_zone
FROM technical_dataset
GROUP BY symbol, month_start
