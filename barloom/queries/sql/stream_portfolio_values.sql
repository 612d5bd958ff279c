-- uses: distinct_trades, latest_closes
WITH last_trades AS (
    SELECT symbol, price, traded_at FROM distinct_trades
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY traded_at DESC, trade_id DESC) = 1
)
SELECT portfolio_id, count(price) AS live_lots,
    count(latest_close) FILTER (price IS NULL) AS stale_lots,
    count(*) - live_lots - stale_lots AS unpriced_lots,
    sum(shares * coalesce(price, latest_close, 0)) AS market_value,
    max(traded_at) AS last_traded_at
FROM portfolio_holdings LEFT JOIN last_trades USING (symbol) LEFT JOIN latest_closes USING (symbol)
WHERE shares > 0
GROUP BY portfolio_id
