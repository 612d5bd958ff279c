-- uses: distinct_trades
SELECT symbol, date_trunc('hour', traded_at) AS bar_start,
    first(price ORDER BY traded_at, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY traded_at, trade_id) AS close_price,
    sum(shares)::BIGINT AS volume, count(*) AS trades, sum(price * shares) / sum(shares) AS vwap
FROM distinct_trades
GROUP BY ALL
