SELECT symbol, count(*) AS records, count(DISTINCT trade_date) AS sessions,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM raw_bars
GROUP BY symbol
