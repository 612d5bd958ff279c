-- uses: distinct_trades, clean_bars
SELECT t.symbol, traded_at::DATE AS trade_date, count(*) AS trades,
    sum(shares)::BIGINT AS traded_shares,
    sum(shares) / max(volume) AS volume_share,
    if(
        max(price_range) IS NULL, NULL, count(*) FILTER (price < low_price OR price > high_price)
    ) AS trades_outside_range
FROM distinct_trades t
LEFT JOIN clean_bars b ON b.symbol = t.symbol AND b.trade_date = traded_at::DATE
GROUP BY t.symbol, traded_at::DATE
